"""Edge-case rows to add to each table. All data is synthetic, including the corrupted text."""

import math

from tests.builders import (
    CUSTOMER_HEADER,
    INVOICE_HEADER,
    make_feed_row,
    make_customer_row,
    line,
    numbered,
)

LINE_BREAKS = ["two\nlines", "cr\r\nlf", "lone\rcr"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    'a "b", c',
    "back\\slash\\",
    "#note",
    " 茶 ",
    '"',
    *LINE_BREAKS,
]

LEDGER = [
    (None,) * 8,
    *[line(invoice="9001", description=text) for text in EDGE_CASE_TEXTS],
    line(invoice="#9001"),
    *[
        line(invoice="9002", price=price)
        for price in (math.nan, math.inf, -math.inf, -0.0, 0.000001, 1e9, None)
    ],
    *[
        line(invoice="9003", quantity=quantity)
        for quantity in (2**31 - 1, -(2**31), 0, None)
    ],
    *[line(invoice="9004", description=text) for text in (None, "Unknown", None)],
    *[line(invoice="9005", quantity=5000, time="2025-06-01")] * 3,
    line(invoice=None, buyer=2, country=None),
    line(invoice="", buyer=2, country=""),
    line(invoice="9006", buyer=3, time=None),
    line(
        invoice="9007",
        buyer=4,
        quantity=1,
        price=1.005,
        time="2024-03-10 02:30:00.000123",
    ),
    *[
        line(invoice="9008", buyer=5, time=time)
        for time in ("2021-05-01", "2024-06-30 23:59:59", "2024-07-01")
    ],
    line(invoice="9008", buyer=5, country="Borea", time="2024-02-29"),
    *[
        line(invoice=time, buyer=2**63 - 1, time=time)
        for time in ("2024-08-31 23:59", "2024-11-29 23:59")
    ],
    *[
        line(invoice=time, buyer=-7, time=time)
        for time in ("2024-08-31 23:59", "2024-11-30 00:00")
    ],
]

FEED = [
    make_feed_row(
        "2025-01-01",
        invoice=None,
        code=None,
        description=None,
        quantity=None,
        time=None,
        price=None,
        buyer=None,
    ),
    make_feed_row("2025-01-01", invoice="9004", description=None),
    make_feed_row("2025-01-02", invoice="9006", buyer=3, time=None),
    make_feed_row("2025-01-02", invoice="9106", buyer=3, time=None),
    make_feed_row("2025-02-01", invoice="9008", code="B2", buyer=5, time="2023-01-01"),
    *[
        make_feed_row(day, invoice=None, buyer=2, country=None, time="2025-01-01")
        for day in ("2025-01-01", "2025-04-01")
    ],
    make_feed_row("2025-03-09 12:00", invoice="9101", buyer=8, time="2025-03-08 12:00"),
    make_feed_row(
        "2025-03-09 12:00:00.000001", invoice="9102", buyer=8, time="2025-03-08 12:00"
    ),
    make_feed_row("2025-03-15 12:00", invoice="9103", buyer=8, time="2025-03-08 12:00"),
    make_feed_row(
        "2025-03-15 12:00:00.000001", invoice="9104", buyer=8, time="2025-03-08 12:00"
    ),
    make_feed_row("2025-01-10", invoice="9105", buyer=9, time="2025-05-20"),
]

CUSTOMERS = [
    make_customer_row(1, None, None, None, None, None),
    *[make_customer_row(2, country=text) for text in EDGE_CASE_TEXTS],
    *[
        make_customer_row(10 + n, monetary=spend)
        for n, spend in enumerate((math.nan, math.inf, -math.inf, -20.0, 0.0, 1e4))
    ],
    *[
        make_customer_row(20 + n, monetary=spend)
        for n, spend in enumerate((99.99, 100.0, 300.0, 300.01, 500.0, 500.01))
    ],
    make_customer_row(30, frequency=-1),
    make_customer_row(31, frequency=0, recency=-3),
    make_customer_row(32, recency=None, monetary=900.0, time="2024-03-10 02:30"),
    make_customer_row(33, monetary=None, country="Nowhere"),
    *[
        make_customer_row(2**63 - 1, recency=900, monetary=777.0, country=country)
        for country in (None, "Zed", "avalon")
    ],
]

INVOICE_TEXT = numbered(
    "odd.csv",
    [
        INVOICE_HEADER,
        "",
        " ",
        ",,,,,,,",
        '"1","A1","Lamp, ""red""","3","2024-03-10 02:30:00","1.005","7.00","Borea, North"',
        '2,A1,"",-0,2024-02-29 23:59:59,-0.0,007,NULL,spare',
        "3,A1,back\\,2147483648,2024-02-30 10:15:00,1e3,9223372036854775808,Avalon",
        "4,A1, pad ,+1,2024-01-01 24:00:00,.5, 7,Avalon",
        "5,A1,Mug,1.5,2024-01-01T10:00:00,5.,7.,Avalon",
        "6,A1,Mug,٣,2024-01-01 10:00:60,NaN,-9223372036854775808,Avalon",
        f"7,A1,Mug,1,2024-1-1 10:00:00,{'9' * 400},7,Avalon",
        '8,A1,12" ruler,1,2024-01-01 10:00:00,1,7,Avalon',
        '9,A1,"Mug"s,1,2024-01-01 10:00:00,1,7,Avalon',
        '10,A1,Mug,1,2024-01-01 10:00:00,1,7,"Aval',
        '11,A1,"' + 'long, ""text"" ' * 2000 + '",1,2024-01-01 10:00:00,1,7,Avalon',
        "12,A1,Mug,1,2024-01-01 10:00:00,1,7,Avalon,,",
        INVOICE_HEADER + ",",
    ],
) + numbered("empty.csv", [INVOICE_HEADER])

CUSTOMER_TEXT = [
    *numbered(
        "odd.csv",
        [
            CUSTOMER_HEADER,
            *[
                '7.0,"Borea, ""North""",0.0,91,2,299.99,2024-03-10T02:30:00.5-05:00,2,3,1,0,"[1,2]","[3,4]"'
            ]
            * 2,
            "7,,0.0,61,4,-5,2024-02-29,0,2,5,1,,",
            "8,Avalon,0.0,2147483648,1,1,2024-02-29Z,0,2,5,0,,",
            "9,Avalon,0.0,1,1,1e2,2023-02-29 10:00:00,0,2,5,0,,",
            "",
            CUSTOMER_HEADER,
        ],
        first=5,
    ),
    *numbered(
        "reordered.csv",
        ['Monetary,"CustomerID",customerid', "5.5,3,4", "5.5,3", CUSTOMER_HEADER],
    ),
    *numbered(
        "headless.csv",
        [
            f"{customer_id},Avalon,0,1,1,1,2024-01-01,0,1,2,0,,"
            for customer_id in (1, 1, 2)
        ],
    ),
    *numbered("blank_first.csv", ["", CUSTOMER_HEADER, "alone"]),
]

ROWS_BY_TABLE = {
    "invoice_lines": LEDGER,
    "invoice_feed": FEED,
    "customer_base": CUSTOMERS,
    "invoice_csv": INVOICE_TEXT,
    "customer_csv": CUSTOMER_TEXT,
}
