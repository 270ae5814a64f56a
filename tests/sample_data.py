"""Builders for small test datasets. All lines, names and malformed records are synthetic."""

import io
import random
import zipfile
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

UK = "United Kingdom"

_LINE_FIELDS = [
    ("invoice_id", pa.string()),
    ("stock_code", pa.string()),
    ("description", pa.string()),
    ("quantity", pa.int64()),
    ("invoice_date", pa.timestamp("us")),
    ("unit_price", pa.decimal128(12, 3)),
    ("customer_id", pa.int64()),
    ("country", pa.string()),
]
SCHEMAS = {
    "invoice_lines": pa.schema([("row_no", pa.int64()), *_LINE_FIELDS]),
    "line_feed": pa.schema(
        [("feed_no", pa.int64()), ("received_at", pa.timestamp("us")), *_LINE_FIELDS]
    ),
    "workbooks": pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "file_bytes": pa.binary()}
    ),
    "export_lines": pa.schema(
        [
            ("line_id", pa.int64()),
            ("file_name", pa.string()),
            ("line_no", pa.int32()),
            ("raw_text", pa.string()),
        ]
    ),
    "account_groups": pa.schema(
        {"customer_id": pa.int64(), "scheme": pa.string(), "group_no": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = (
    "MUG",
    "MUG ",
    " mug",
    "",
    "NULL",
    'LAMP, 12" "TALL"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "CRÈME",
    "CRE\N{COMBINING GRAVE ACCENT}ME",
    "～ wave",
    "\U0001f375 tea",
    "long " * 800,
)


def line(
    invoice="1001",
    code="101A",
    text="MUG",
    quantity=1,
    when="2021-01-04 09:00",
    price="5",
    customer=1,
    country=UK,
):
    timestamp = datetime.fromisoformat(when) if isinstance(when, str) else when
    return (
        invoice,
        code,
        text,
        quantity,
        timestamp,
        price and Decimal(price),
        customer,
        country,
    )


def add_row_numbers(lines):
    return [(row_no, *values) for row_no, values in enumerate(lines, 1)]


def table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, name, rows):
    ddl = ", ".join(
        f"{field.name} {_SPARK_TYPES[str(field.type)]}" for field in SCHEMAS[name]
    )
    return spark.createDataFrame(table(name, rows), ddl)


_SPARK_TYPES = {
    "int32": "int",
    "int64": "bigint",
    "string": "string",
    "binary": "binary",
    "timestamp[us]": "timestamp_ntz",
    "decimal128(12, 3)": "decimal(12,3)",
}


def make_invoice_lines(spark, lines):
    return frame(spark, "invoice_lines", add_row_numbers(lines))


def write_data_dir(folder, **tables):
    """Write one Parquet file per table to the directory; omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet", row_group_size=250)
    return str(folder)


def make_edge_case_tables(seed=7, size=400):
    """Generate low-cardinality tables with many ties, duplicates, nulls and rounding midpoints."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 31, 1, 30),
        None,
    ]
    timestamps += [
        datetime(2024, 11, 30, 23),
        datetime(2024, 12, 1),
        datetime(2024, 12, 1, 1),
    ]
    timestamps += [
        datetime(2024, 8, 31, 12) + timedelta(hours=84 * step) for step in range(12)
    ]

    def generate_line():
        prefix = rng.choice(["", "", "", "", "C", "c"])
        return line(
            rng.choice([None, *[f"{prefix}{number}" for number in range(12)]]),
            rng.choice([None, "POST", "post", "POST ", "M", "", *"abcdefghijkl"]),
            rng.choice([None, *EDGE_CASE_TEXTS]),
            rng.choice([None, 0, 1, 1, 2, 3, 5, -1] if prefix != "C" else [-1, -4, 1]),
            rng.choice(timestamps),
            rng.choice(
                [None, "0", "-1", "0.001", "0.005", "0.125", "1", "1", "2.5", "2.505"]
            ),
            rng.choice([None, 2**40, 2**40, -3, *range(size // 8)]),
            rng.choice([None, UK, UK, UK, "united kingdom", "France", ""]),
        )

    lines = [generate_line() for _ in range(size)]
    lines += [
        line("1", customer=901, when=None),
        line("C1", customer=902, quantity=-1, when=timestamps[0]),
        line("2", customer=903, price="0.3", when=timestamps[0]),
        line("C2", customer=903, price="0.1", quantity=-3, when=timestamps[1]),
        line(None, customer=904, when=timestamps[1]),
        line(None, None, None, None, None, None, None, None),
    ]
    lines += rng.choices(lines, k=size // 5)
    row_numbers = rng.sample(range(-5, 3 * len(lines)), len(lines))

    feed_lines = [generate_line() for _ in range(size // 2)] + rng.choices(
        lines, k=size // 10
    )
    feed_lines += rng.choices(feed_lines, k=size // 5)
    delays = [timedelta(0), timedelta(1), timedelta(1, microseconds=1), timedelta(90)]
    feed = [
        (feed_no, (values[4] or timestamps[0]) + rng.choice(delays), *values)
        for feed_no, values in enumerate(feed_lines)
    ]
    feed += rng.choices(feed, k=size // 20)
    rng.shuffle(feed)

    schemes = {
        "desk": range(5),
        "pair": (3, 7),
        "one": (0,),
        "pilot": (-1, 0),
        "": range(-1, 25),
    }
    groups = [
        (customer, scheme, rng.choice(group_numbers))
        for scheme, group_numbers in schemes.items()
        for customer in (2**40, 902, 999, *range(size // 8))
        if rng.random() < 0.9
    ]
    groups += [*rng.choices(groups, k=10), (999, "nobody", 1)]
    return {
        "invoice_lines": [
            (row_no, *values) for row_no, values in zip(row_numbers, lines)
        ],
        "line_feed": feed,
        "account_groups": groups,
        "export_lines": [
            (n, "depot.csv", n, text) for n, text in enumerate(CSV_RECORDS, 1)
        ],
    }


def make_extreme_value_data():
    """Build small tables with values at or near the limits of their data types."""
    min_date = datetime(1, 1, 1)
    max_date = datetime(9999, 12, 30, 23, 59)
    max_price = "999999999.999"
    lines = [
        line("1", quantity=10**12, price=max_price, customer=2**63 - 1, when=min_date),
        line(
            "C1", quantity=-(10**11), price=max_price, customer=2**63 - 1, when=max_date
        ),
        line(
            "2", quantity=-(10**12), price=max_price, customer=-(2**63), when=max_date
        ),
        line("C2", quantity=0, customer=-(2**63)),
        line(
            "3",
            "B",
            quantity=2**62,
            price="0.001",
            customer=0,
            when=datetime(1582, 10, 10),
        ),
        line(
            "4",
            "C",
            quantity=10,
            price="0.001",
            customer=-1,
            when=datetime(1969, 12, 31, 23),
        ),
        line("5", "D", None, quantity=None, customer=5),
        line("C5", "D", quantity=None, customer=5),
    ]
    return {
        "invoice_lines": [
            (2**63 - 1 - row_no, *values) for row_no, values in enumerate(lines)
        ],
        "line_feed": [
            (-n, min_date, *values[:7], "Atlantis") for n, values in enumerate(lines)
        ],
        "account_groups": [
            (2**63 - 1, "s", -(2**31)),
            (0, "s", 2**31 - 1),
            (-1, "s", 2**31 - 1),
        ],
    }


# Maps each raw CSV record to its expected status; the first entry is the header.
CSV_RECORDS = {
    "\N{BYTE ORDER MARK}Invoice,Code,Text,Units,Date,Price,Customer,Country": None,
    "1,A,MUG,2,2024-02-29 10:00:00,1.5,7,France": "ok",
    '"1","A","MUG, ""TALL"" \\","-2.0","2024-03-31 01:30:00","-0.001","7.0"," UK ",ninth': "ok",
    ',,"",,,,,': "ok",
    '1,A,"two\nlines",-9223372036854775808,0001-01-01 00:00:00,999999999.999,007,x': "ok",
    '1,A,"' + '"",' * 20_000 + '",1,,,,x': "ok",
    None: "bad_record",
    "": "bad_record",
    "1,A,MUG,2,2024-02-29 10:00:00,1.5,7": "bad_record",
    '1,A,12" MUG,2,,,,x': "bad_record",
    '1,A,"MUG"S,2,,,,x': "bad_record",
    '1,A,"MUG,2,,,,x': "bad_record",
    "1,A,MUG,six,never,free,guest,x": "bad_quantity",
    "1,A,MUG,1.5,,,,x": "bad_quantity",
    "1,A,MUG, 1,,,,x": "bad_quantity",
    "1,A,MUG,+1,,,,x": "bad_quantity",
    "1,A,MUG,٣,,,,x": "bad_quantity",
    '1,A,MUG,"1\n",,,,x': "bad_quantity",
    "1,A,MUG,9223372036854775808,,,,x": "bad_quantity",
    "1,A,MUG,1,2023-02-29 10:00:00,free,,x": "bad_date",
    "1,A,MUG,1,2023-01-01 24:00:00,,,x": "bad_date",
    "1,A,MUG,1,2023-01-01 23:59:60,,,x": "bad_date",
    "1,A,MUG,1,0000-01-01 00:00:00,,,x": "bad_date",
    "1,A,MUG,1,2023-01-01,,,x": "bad_date",
    "1,A,MUG,1,,1.2345,guest,x": "bad_price",
    "1,A,MUG,1,,1234567890,,x": "bad_price",
    "1,A,MUG,1,,.5,,x": "bad_price",
    "1,A,MUG,1,,1e2,,x": "bad_price",
    "1,A,MUG,1,,1,7.00,x": "bad_customer",
}

HEADER = ["Invoice", "Code", "Text", "Units", "Date", "Price", "Customer", "Country"]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, written to the worksheet verbatim."""


def build_workbook(rows, use_shared_strings=True, date1904=False):
    """Return .xlsx bytes with the rows in the first worksheet, which is stored as sheet2.xml."""
    strings = {}

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            return (
                f"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1):.17g}</v>"
            )
        if not isinstance(value, str):
            return f"><v>{value if isinstance(value, int) else format(float(value), '.17g')}</v>"
        text = f"<t>{escape(value).replace('\r', '&#13;')}</t>"
        if use_shared_strings:
            return f' t="s"><v>{strings.setdefault(text, len(strings))}</v>'
        return f' t="inlineStr"><is>{text}</is>'

    def render_row(row_no, values):
        non_null = [
            entry for entry in zip(ascii_uppercase, values) if entry[1] is not None
        ]
        cells = "".join(
            f'<c r="{col}{row_no}"{render_cell(value)}</c>' for col, value in non_null
        )
        return f'<row r="{row_no}">{cells}</row>'

    def render_relationships(*targets):
        relationships = "".join(
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{relationships}</Relationships>"

    def render_sheet(sheet_rows):
        data = "".join(
            render_row(row_no, values) for row_no, values in enumerate(sheet_rows, 1)
        )
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{data}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
            '<sheets><sheet name="Lines" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet([["notes"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{s}</si>' for s in strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
