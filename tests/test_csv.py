from itertools import product

from tests import sample_data
from tests.comparing import index_by_key, rows
from tierwise.plans.ingest import ingest_csv_exports
from tierwise.runtime import create_small_dataframe

SPECIAL_CHARS = ' ,"\\\n\r\t#a\0\x1c\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}\U0001f375'


def test_csv_round_trip_preserves_arbitrary_text(spark, output):
    short_texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    texts = [None, *short_texts, *sample_data.EDGE_CASE_TEXTS]
    df = create_small_dataframe(spark, zip(texts, texts), "first string, last string")
    assert rows(output.write_csv("texts", df)) == rows(df)


def test_writing_typed_lines_is_idempotent(spark, output):
    lines_df = sample_data.frame(
        spark, "invoice_lines", sample_data.make_edge_case_tables()["invoice_lines"]
    )
    for write in (output.write_csv, output.write_table):
        write("lines", lines_df)
        assert rows(write("lines", lines_df)) == rows(lines_df)


def test_assigns_statuses_and_quarantines_invalid_records_with_raw_text(spark, output):
    exports_df = sample_data.frame(
        spark, "export_lines", sample_data.make_edge_case_tables()["export_lines"]
    )
    ingested = index_by_key(ingest_csv_exports(exports_df, output), "line_id")
    expected = list(sample_data.CSV_RECORDS.items())[1:]
    assert [ingested[line_id]["status"] for line_id in sorted(ingested)] == [
        s for _, s in expected
    ]
    rejected_df = output.read_table("quarantine/export_lines").select(
        "raw_text", "reason"
    )
    assert set(rows(rejected_df)) == {
        (text, status) for text, status in expected if status != "ok"
    }
