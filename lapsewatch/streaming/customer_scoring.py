"""Score customer rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.models.kmeans import DEFAULT_SEGMENT_MODEL, KMeansModel
from lapsewatch.models.labelling import label_customers
from lapsewatch.schemas import CUSTOMER_KEY
from lapsewatch.streaming.job import StreamJob

_LABELS_SCHEMA = "customer_id bigint, country string, risk_tier string, churn_candidate boolean, cluster_id int"


class CustomerScoring(StreamJob):
    """Append each incoming customer row with its risk tier, churn flag and segment.

    The job is stateless, and Spark's file sink provides exactly-once writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model: KMeansModel = DEFAULT_SEGMENT_MODEL,
    ):
        super().__init__(spark, job_dir)
        self.model = model

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        labelled = label_customers(stream, self.model, "cluster_id")
        labels = labelled.select(
            *CUSTOMER_KEY, "risk_tier", "churn_candidate", "cluster_id"
        )
        return labels.writeStream.format("parquet").option("path", self.path("labels"))

    def result(self) -> DataFrame:
        return self.spark.read.schema(_LABELS_SCHEMA).parquet(self.path("labels"))
