"""Schemas for the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Composite key: a customer who buys in several countries has one row per country.
CUSTOMER_KEY = ("customer_id", "country")
RFM_MEASURES = ("recency_days", "frequency", "monetary")
VECTOR_COLUMNS = ("features", "scaled_features")

INVOICE_LINES = _build_schema(
    invoice=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_ts=TimestampNTZType(),
    price=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)

INVOICE_FEED = StructType(
    [*INVOICE_LINES, StructField("received_ts", TimestampNTZType())]
)

TEXT_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

RFM = _build_schema(
    customer_id=LongType(),
    country=StringType(),
    recency_days=IntegerType(),
    frequency=LongType(),
    monetary=DoubleType(),
    last_purchase_ts=TimestampNTZType(),
)

CUSTOMER_FEATURES = _build_schema(
    customer_id=LongType(),
    country=StringType(),
    country_index=DoubleType(),
    recency_days=IntegerType(),
    frequency=LongType(),
    monetary=DoubleType(),
    last_purchase_ts=TimestampNTZType(),
    purchase_hour=IntegerType(),
    purchase_month=IntegerType(),
    day_of_week=IntegerType(),
    is_weekend=IntegerType(),
    features=ArrayType(DoubleType()),
    scaled_features=ArrayType(DoubleType()),
)

# Maps column names to header names in invoice CSV files.
INVOICE_HEADER_NAMES = {
    "invoice": "Invoice",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_ts": "InvoiceDate",
    "price": "Price",
    "customer_id": "Customer ID",
    "country": "Country",
}

# Maps column names to header names in customer CSV files.
CUSTOMER_HEADER_NAMES = {
    "customer_id": "CustomerID",
    "country": "Country",
    "country_index": "CountryIndex",
    "recency_days": "RecencyDays",
    "frequency": "Frequency",
    "monetary": "Monetary",
    "last_purchase_ts": "LastPurchaseTS",
    "purchase_hour": "PurchaseHour",
    "purchase_month": "PurchaseMonth",
    "day_of_week": "DayOfWeek",
    "is_weekend": "is_weekend",
    "features": "features",
    "scaled_features": "scaledFeatures",
}
