import io
import os
import tracemalloc
import zipfile
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from tests import sample_data
from tests.comparing import get_single_record, to_records, rows
from tests.sample_data import HEADER, RawCell, line, build_workbook
from tierwise.plans.ingest import ingest_workbooks
from tierwise.queries import ledger
from tierwise.sources import workbooks, xlsx


def uploads(spark, *contents):
    records = [
        (file_id, f"depot/{file_id}.xlsx", c) for file_id, c in enumerate(contents, 1)
    ]
    return sample_data.frame(spark, "workbooks", records)


def read_column(spark, column_index, cells):
    """Write the cells to the column at ``column_index`` and return their decoded values."""
    sheet = [HEADER, *[[*["x"] * column_index, cell, "x"] for cell in cells]]
    lines = workbooks.get_accepted_lines(
        workbooks.decode(uploads(spark, build_workbook(sheet)))
    )
    return lines.toArrow().sort_by("sheet_row")[2 + column_index].to_pylist()


@pytest.mark.parametrize("shared", [True, False])
def test_round_trip_preserves_lines(spark, output, shared):
    lines = [
        line(text=text, customer=2**40) for text in sample_data.EDGE_CASE_TEXTS if text
    ]
    lines += [
        line(quantity=-3, price="0.55", when="2024-03-31 01:30:59"),
        line(*[None] * 7),
    ]
    stored = ingest_workbooks(
        uploads(spark, build_workbook([HEADER, *lines], shared)), output
    )
    actual = [tuple(row.values()) for row in to_records(stored.orderBy("sheet_row"))]
    assert actual == [
        (1, sheet_row, *values, []) for sheet_row, values in enumerate(lines, 2)
    ]


def test_cells_in_text_columns_are_converted_to_strings(spark):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>TEA </t></r><r><t>POT</t></r><rPh><t>x</t></rPh></is>'
    )
    cells = {
        23843: "23843",
        RawCell("><v>17.0</v>"): "17",
        RawCell("><v>1.02E+9</v>"): "1020000000",
        2.5: "2.5",
        "007.0": "007.0",
        "": None,
        "a_x000D_b": "a\rb",
        rich_text: "TEA POT",
        RawCell(' t="str"><f>A1</f><v>formula</v>'): "formula",
    }
    assert read_column(spark, 1, cells) == list(cells.values())


def test_invalid_cells_become_null(spark):
    quantities = {-(2**63): -(2**63), 2**63: None, 1.5: None, "3": None, 1e300: None}
    assert read_column(spark, 3, quantities) == list(quantities.values())
    dates = {
        1: datetime(1899, 12, 31),
        0.999999: datetime(1899, 12, 31),
        1e9: None,
        "tbc": None,
    }
    assert read_column(spark, 4, dates) == list(dates.values())
    prices = {
        0.0625: Decimal("0.062"),
        0.1875: Decimal("0.188"),
        1e9: None,
        1e300: None,
        "2": None,
    }
    assert read_column(spark, 5, prices) == list(prices.values())


def test_supports_1904_date_system(spark):
    content = build_workbook([HEADER, [None, None, None, None, 0.5]], date1904=True)
    lines = workbooks.get_accepted_lines(workbooks.decode(uploads(spark, content)))
    assert get_single_record(lines)["invoice_date"] == datetime(1904, 1, 1, 12)


def test_bad_files_are_audited_and_quarantined(spark, output):
    valid = build_workbook(
        [HEADER, [*line(quantity="tbc"), None, 4, "note", ""], [], [""], line()]
    )
    # The corrupt files are synthetic test data.
    contents = [
        valid,
        None,
        b"not a workbook",
        valid[:-40],
        build_workbook([HEADER[:7], line()[:7]]),
    ]
    files = uploads(
        spark, *contents, build_workbook([HEADER]), build_workbook([]), valid, None
    )
    assert rows(workbooks.audit_uploads(workbooks.decode(files))) == [
        (1, "ok", 11, 2, 1, None),
        (2, "unreadable", None, None, None, None),
        (3, "unreadable", None, None, None, None),
        (4, "unreadable", None, None, None, None),
        (5, "too_few_columns", 7, 1, None, None),
        (6, "ok", 8, 0, 0, None),
        (7, "too_few_columns", 0, 0, None, None),
        (8, "ok", 11, 2, 1, 1),
        (9, "unreadable", None, None, None, None),
    ]
    ingest_workbooks(files, output)
    lines = ingest_workbooks(files, output).select("file_id", "sheet_row", "extra")
    extra = [None, "4", "note"]
    assert rows(lines) == [(1, 2, extra), (1, 5, []), (8, 2, extra), (8, 5, [])]
    assert [row[0] for row in rows(output.read_table("quarantine/workbooks"))] == [
        2,
        3,
        4,
        5,
        7,
        9,
    ]


def test_file_ids_follow_path_order_including_empty_files(output, tmp_path):
    for name in ("c/first 100%.xlsx", "a/second.XLSX", "a/notes.txt"):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(build_workbook([HEADER, line(text=name)]))
    (tmp_path / "in" / "b.xlsx").touch()
    lines = ingest_workbooks(str(tmp_path / "in"), output).select(
        "file_id", "description"
    )
    assert rows(lines) == [(1, "a/second.XLSX"), (3, "c/first 100%.xlsx")]
    assert rows(output.read_table("quarantine/workbooks").drop("file_name")) == [
        (2, "unreadable")
    ]


def test_hidden_and_old_files_are_loaded_and_headers_recorded(output, tmp_path):
    names = [".dot.xlsx", "_north.xlsx", "_old/b.xlsx", "_year=1999/c.xlsx", "a.xlsx"]
    for name in names:
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(build_workbook([[name, *HEADER[1:]], line(text=name)]))
        os.utime(path, (1, 1))
    (tmp_path / "in" / "_old" / "empty.xlsx").touch()
    lines = ingest_workbooks(str(tmp_path / "in"), output).select(
        "file_id", "description"
    )
    assert rows(lines) == list(zip([1, 2, 3, 5, 6], names))
    assert rows(output.read_table("quarantine/workbooks").drop("file_name")) == [
        (4, "unreadable")
    ]
    headers = output.read_table("workbook_files").select("file_id", "header").dropna()
    assert rows(headers) == [
        (file_id, [name, *HEADER[1:]]) for file_id, name in rows(lines)
    ]


def test_hidden_files_are_read_without_copying(output, tmp_path, monkeypatch):
    names = [".a 100%.xlsx", "_archive/b%20#é?.xlsx", "_c.xlsx"]
    (tmp_path / "in" / "_archive").mkdir(parents=True)
    for name in names:
        (tmp_path / "in" / name).write_bytes(build_workbook([HEADER, line(text=name)]))
    monkeypatch.setattr(
        "tierwise.sources.files.copy", lambda *_: pytest.fail("a file was copied")
    )
    lines = ingest_workbooks(str(tmp_path / "in"), output).select(
        "file_id", "description"
    )
    assert rows(lines) == list(enumerate(names, 1))


def test_loads_hidden_file_from_hadoop_only_filesystem(output, tmp_path, configure):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "_a.xlsx").write_bytes(
        build_workbook([HEADER, line(text="mounted")])
    )
    configure({"fs.viewfs.mounttable.depots.link./mount": tmp_path.as_uri()})
    lines = ingest_workbooks("viewfs://depots/mount/in", output).select(
        "file_id", "description"
    )
    assert rows(lines) == [(1, "mounted")]


def test_truncated_sheet_is_quarantined_without_partial_load(spark, output):
    original = zipfile.ZipFile(io.BytesIO(build_workbook([HEADER, *[line()] * 500])))
    truncated = io.BytesIO()
    with zipfile.ZipFile(truncated, "w") as archive:
        for name in original.namelist():
            # Simulate corruption: only the first sheet is long enough to be truncated.
            archive.writestr(name, original.read(name)[:60_000])
    assert rows(ingest_workbooks(uploads(spark, truncated.getvalue()), output)) == []
    assert (
        get_single_record(output.read_table("quarantine/workbooks"))["reason"]
        == "unreadable"
    )


def test_peak_memory_does_not_grow_with_row_count():
    def measure_peak_memory(num_rows):
        content = build_workbook([HEADER, *[line()] * num_rows])
        tracemalloc.start()
        try:
            assert sum(1 for _ in xlsx.read_first_sheet(content).rows) == num_rows + 1
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(8000) < 1.2 * measure_peak_memory(800)


def test_audit_row_counts_match_loaded_lines(spark, small_data):
    audit = ledger.workbook_audit(spark, small_data).filter(
        "status = 'ok' AND data_rows > 0"
    )
    loaded = ledger.ingest_workbooks(spark, small_data).groupBy("file_id").count()
    assert rows(loaded) == rows(audit.select("file_id", "data_rows")) != []


def test_single_byte_corruption_raises_only_known_read_errors():
    content = build_workbook([HEADER, line()])
    for offset, byte in product(range(len(content)), (0, 12, 14, 255)):
        # Simulate corruption by overwriting one byte.
        with suppress(*xlsx.READ_ERRORS):
            list(
                xlsx.read_first_sheet(
                    content[:offset] + bytes([byte]) + content[offset + 1 :]
                ).rows
            )
