"""Test data builders for invoice lines and customer rows. All shops, products and places are fictional."""

from datetime import datetime

from lapsewatch import schemas
from lapsewatch.frames import create_local_dataframe

INVOICE_HEADER = ",".join(schemas.INVOICE_HEADER_NAMES.values())
CUSTOMER_HEADER = ",".join(schemas.CUSTOMER_HEADER_NAMES.values())


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def line(
    invoice="1001",
    code="A1",
    description="Mug",
    quantity=2,
    time="2024-01-05 10:00",
    price=2.5,
    buyer=1,
    country="Avalon",
):
    return invoice, code, description, quantity, at(time), price, buyer, country


def make_feed_row(received_ts: str, **fields):
    return *line(**fields), at(received_ts)


def make_customer_row(
    buyer=1,
    recency=100,
    frequency=2,
    monetary=250.0,
    country="Avalon",
    time="2024-09-10 12:00",
):
    return buyer, country, recency, frequency, monetary, at(time)


def numbered(file_name: str, lines: list[str], first: int = 1):
    return [
        (file_name, line_number, text)
        for line_number, text in enumerate(lines, start=first)
    ]


def ledger(spark, rows):
    return create_local_dataframe(spark, rows, schemas.INVOICE_LINES)


def feed(spark, rows):
    return create_local_dataframe(spark, rows, schemas.INVOICE_FEED)


def customers(spark, rows):
    return create_local_dataframe(spark, rows, schemas.RFM)


def make_text_lines_df(spark, rows):
    return create_local_dataframe(spark, rows, schemas.TEXT_LINES)
