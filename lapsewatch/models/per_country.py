"""Fit a separate k-means model for each country with enough customers.

The data is heavily skewed towards one country, so a country's rows are never shuffled to a single task.
All models share the same scans, and only each country's bounded grid summary is processed as a group.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from lapsewatch.frames import cached, create_local_dataframe
from lapsewatch.models import seeding
from lapsewatch.models.kmeans import CENTRE_SCHEMA, ModelKey, run_lloyd_iterations
from lapsewatch.models.points import MOMENT_TERMS, to_coordinates, aggregate_grid_cells
from lapsewatch.models.preparation import SEED
from lapsewatch.operators.scaling import Scaler, scaling_statistics, z_score
from lapsewatch.operators.skew import get_parallelism
from lapsewatch.schemas import RFM_MEASURES
from lapsewatch.storage import materialize

# Number of models whose parameters are broadcast at a time. Above this, countries are fitted in batches.
MODELS_PER_BATCH = 10_000
MIN_SAMPLES_PER_TASK = 8

# Serialise the seeding module with the task closure so executors don't need this package installed.
cloudpickle.register_pickle_by_value(seeding)


def _iter_country_batches(
    country_stats: DataFrame, batch_size: int
) -> Iterator[list[Row]]:
    """Yield the rows of ``country_stats`` in disjoint batches of up to roughly ``batch_size``."""
    first_rows = country_stats.take(batch_size + 1)
    if len(first_rows) <= batch_size:
        yield first_rows
        return
    country_stats = materialize(country_stats, "countries")
    num_batches = math.ceil(country_stats.count() / batch_size)
    for batch_id in range(num_batches):
        yield country_stats.filter(
            pmod(xxhash64("country"), lit(num_batches)) == batch_id
        ).collect()


def _initialise_centres(
    points: DataFrame, num_samples: int, k: int, seed: int
) -> dict[ModelKey, np.ndarray]:
    def select_sample_centres(cells: pa.Table) -> pa.Table:
        moments = cells.sort_by("cell")["moments"].combine_chunks().flatten().to_numpy()
        centres = seeding.select_initial_centres(
            moments.reshape(-1, len(MOMENT_TERMS)), k, seed
        )
        return pa.table({"sample": cells["sample"][:1], "centres": [centres.tolist()]})

    # Repartition explicitly: the data is too small for Spark to parallelise, but each sample takes CPU time.
    cells = aggregate_grid_cells(points).repartition(
        min(num_samples // MIN_SAMPLES_PER_TASK + 1, get_parallelism(points)), "sample"
    )
    centres_df = cells.groupBy("sample").applyInArrow(
        select_sample_centres, "sample int, centres array<array<double>>"
    )
    return {(sample, k): np.array(centres) for sample, centres in centres_df.collect()}


def _fit_country_batch(
    df: DataFrame, country_stats: list[Row], k: int, seed: int
) -> DataFrame:
    spark = df.sparkSession
    scaling_stats = create_local_dataframe(
        spark,
        [
            (sample, row["country"], row["means"], row["deviations"])
            for sample, row in enumerate(country_stats)
        ],
        "sample int, fitted_country string, means array<double>, deviations array<double>",
    )
    joined_df = df.join(
        broadcast(scaling_stats), col("country").eqNullSafe(col("fitted_country"))
    )
    z_scores = [
        z_score(col(name), col("means")[axis], col("deviations")[axis])
        for axis, name in enumerate(RFM_MEASURES)
    ]
    with cached(joined_df.select("sample", *to_coordinates(z_scores))) as points:
        results = run_lloyd_iterations(
            points, _initialise_centres(points, len(country_stats), k, seed)
        )

    segments = []
    for (sample, _), clusters in results.items():
        # Empty clusters only remain in countries with fewer than k distinct points.
        if clusters.sizes.all():
            centres = Scaler.from_statistics(
                RFM_MEASURES, country_stats[sample]
            ).unscale(clusters.centres)
            for cluster, (centre, size) in enumerate(
                zip(centres, clusters.sizes, strict=True)
            ):
                segments.append(
                    (country_stats[sample]["country"], cluster, *centre, size)
                )
    return create_local_dataframe(
        spark,
        segments,
        f"country string, cluster_id int, {CENTRE_SCHEMA}, customers bigint",
    )


def fit_segments_per_country(
    df: DataFrame,
    k: int = 3,
    min_rows: int = 30,
    seed: int = SEED,
    models_per_wave: int = MODELS_PER_BATCH,
) -> DataFrame:
    """Return the centres and sizes of ``k`` segments per country, fitted on measures standardised per country.

    Countries with fewer than ``min_rows`` rows or ``k`` distinct points are skipped.
    """
    country_stats = df.groupBy("country").agg(
        count("*").alias("rows"), *scaling_statistics(RFM_MEASURES)
    )
    batches = _iter_country_batches(
        country_stats.filter(col("rows") >= min_rows), models_per_wave
    )
    first_result = _fit_country_batch(df, next(batches), k, seed)
    remaining_results = (
        materialize(_fit_country_batch(df, batch, k, seed), "segments")
        for batch in batches
    )
    return reduce(DataFrame.unionByName, remaining_results, first_result)
