"""Tests for CSV record parsing and file and folder I/O. Malformed records are synthetic."""

import csv
import io
import logging
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgertide.errors import SPARK_ERRORS, MissingColumnError, MissingInputError
from ledgertide.functions.text import split_record
from ledgertide.jobs.category_model import train_and_evaluate
from ledgertide.jobs.exports import category_panel
from ledgertide.jobs.ingest import (
    entries_to_panel,
    report_training_runs_at,
    scan_uploads,
    upload_folder_to_panel,
)
from ledgertide.models.settings import BoostingSettings
from ledgertide.sources.csv import read_csv, with_inferred_types, write_csv
from ledgertide.sources.csv_records import read_upload_folder
from tests.awkward_tables import CATEGORIES
from tests.comparing import assert_same_rows

RECORDS = st.lists(
    st.lists(st.text('a ,"\n\\é'), min_size=2, max_size=4), min_size=30, max_size=60
)


def as_record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    return buffer.getvalue().removesuffix("\n")


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(records=RECORDS)
def test_split_record_round_trips_csv_writer_output(spark, records):
    lines = spark.createDataFrame(
        [(as_record(fields),) for fields in records], "line string"
    )
    assert [
        fields for (fields,) in lines.select(split_record(col("line"))).collect()
    ] == records


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(records=RECORDS)
def test_read_upload_folder_round_trips_records(spark, tmp_path_factory, records):
    folder = tmp_path_factory.mktemp("uploads")
    csv_records = list(map(as_record, records))
    (folder / "one.csv").write_text("\n".join(["a,b", *csv_records]), encoding="utf-8")
    _, lines = read_upload_folder(spark, str(folder))
    assert [row.line_text for row in lines.orderBy("line_no").collect()] == csv_records


def test_csv_round_trip_preserves_schema_and_values(spark, output):
    texts = [*CATEGORIES, " padded ", "cr\r\nlf", "lone\rreturn", "#first", '"', "\\"]
    numbers = [0.1 + 0.2, 1.23456789e17, -math.inf, None]
    rows = [(text, numbers[n % 4], n, n % 2 == 0) for n, text in enumerate(texts)]
    columns = ["category", 'a "b", c.d ', "two\nlines", "back`tick"]
    df = spark.createDataFrame(rows, "a string, b double, c bigint, d boolean").toDF(
        *columns
    )
    write_csv(df, output)
    result_df = with_inferred_types(
        read_csv(spark, output, verbatim=["category"]), ["category"]
    )
    assert result_df.dtypes == df.dtypes
    assert sorted(result_df.collect(), key=lambda row: row[2]) == rows


def test_strips_crlf_line_endings_outside_quotes(spark, tmp_path):
    (tmp_path / "sales.csv").write_bytes(b'\xef\xbb\xbfa,b\r\n1,"x\r\ny"\r\n2,z\r\n')
    df = read_csv(spark, str(tmp_path / "sales.csv"))
    assert df.columns == ["a", "b"]
    assert_same_rows(df, [("1", "x\r\ny"), ("2", "z")])


def test_unnamed_and_duplicate_columns_get_unique_names(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"\xef\xbb\xbfa,,a,A\r\n1,x,true,\r\n\r\n2\r\n")
    df = with_inferred_types(read_csv(spark, str(tmp_path / "rows.csv")))
    assert df.columns == ["a", "Unnamed: 1", "a.1", "A"]
    assert df.collect() == [(1, "x", True, None), (2, None, None, None)]


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b\nFrames 12",1\nTea,2\nFrames 9",3\n')
    df = read_csv(spark, str(tmp_path / "rows.csv"))
    assert df.collect() == [('Frames 12"', "1"), ("Tea", "2"), ('Frames 9"', "3")]


def test_multiline_records_preserve_file_order(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b\n1,"x\ny"\n2,z\n3,"\n"\n4,z\n')
    assert [
        row.a for row in read_csv(spark, str(tmp_path / "rows.csv")).collect()
    ] == list("1234")


@pytest.mark.parametrize("field", ["plain", '"two\nlines"'])
def test_mismatched_headers_across_files_raise(spark, tmp_path, field):
    (tmp_path / "one.csv").write_text(f"a,b\n1,{field}\n")
    (tmp_path / "two.csv").write_text("b,a\nx,2\n")
    with pytest.raises((MissingColumnError, *SPARK_ERRORS), match="header"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("category", "line"), [("B, C", 4), ("B\nC", 5)])
def test_record_with_extra_fields_is_reported_and_skipped(
    spark, tmp_path, caplog, category, line
):
    records = ["2021-03-05,A,10", f'2021-03-06,"{category}",2', "2021-03-04,A,1,204.50"]
    (tmp_path / "sales.csv").write_text("\n".join(["Date,Category,Sales", *records]))
    panel = category_panel(spark, str(tmp_path / "sales.csv"))
    assert_same_rows(panel.select("category", "sales"), [("A", 10.0), (category, 2.0)])
    assert f"sales.csv, line {line}." in caplog.text
    rejected_df = spark.read.parquet(
        caplog.text.partition("See ")[2].partition(".\n")[0]
    )
    assert_same_rows(rejected_df.drop("file_name"), [(line, records[2])])


def test_training_log_matches_training_run_report(spark, tmp_path, output, caplog):
    records = [f"x,2021-{month_no:02},A,{month_no}" for month_no in (*range(1, 13), 12)]
    records += [
        "x,2021-01,A,many",
        "x,never,A,1",
        "x,never,A,2",
        "x,2021-01,A,1,204.50",
    ]
    (tmp_path / "sales.csv").write_text(
        "\n".join(["Note,Booked,Segment,Qty", *records])
    )
    with caplog.at_level(logging.INFO, "ledgertide"):
        boosting_settings = BoostingSettings(trees=1)
        train_and_evaluate(
            spark, f"{tmp_path}/sales.csv", output, settings=boosting_settings
        )
    for message in (
        "The category is 'Segment', the measure 'Qty' and the date 'Booked'.",
        "1 records wider than the header were skipped",
        "3 of 16 rows were left out: 1 without a finite measure and 2 without a readable date.",
        "13 rows are used.",
        "(2021-12-01 to 2021-12-01). Windows: 3,6.",
        "Of 12 panel rows, 6 are warm-up, 5 train and 1 are held out.",
    ):
        assert message in caplog.text
    report = report_training_runs_at(
        spark, f"{tmp_path}/sales.csv", f"{tmp_path}/report"
    )
    counts = (16, 1, 1, 2, 13, 12, "3,6", 6, 5, 1)
    december = date(2021, 12, 1)
    assert report.first()[1:] == (
        "ok",
        "Segment",
        "Qty",
        "Booked",
        *counts,
        december,
        december,
    )


def test_malformed_records_are_reported_with_file_and_line(spark, output):
    files = spark.createDataFrame(
        [(1, "a,b"), (2, None)], "file_id bigint, header_line string"
    )
    texts = ["1,NA", "short", "", '1,"cut off', "1,2,3"]
    rows = [(1, n, text) for n, text in enumerate(texts, start=1)] + [
        (2, 1, "x"),
        (3, 1, "x"),
    ]
    lines = spark.createDataFrame(
        rows, "file_id bigint, line_no bigint, line_text string"
    )
    assert_same_rows(
        scan_uploads(files, lines, output).select("line_no", "column_name", "cell"),
        [(1, "a", "1"), (1, "b", None), (2, "a", "short"), (2, "b", None)],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/malformed_records").drop("line_text"),
        [
            (1, 3, "empty"),
            (1, 4, "wrongly_quoted"),
            (1, 5, "too_wide"),
            (2, 1, "no_header"),
            (3, 1, "no_file"),
        ],
    )


def test_builds_one_panel_from_files_with_different_schemas(spark, tmp_path, output):
    contents = {
        "plain file.csv": "\ufeffDate,Category,Sales\r\n2021-03-04,A,1\r\n2021-03-05,A,2\r\n",
        "stray.csv": (
            'Qty,Segment,Booked\n4,B,"cut off\n8,B,2021-04\n16,"B\nC",2021-04\n32,B,2021-04\n'
        ),
        "lacking.csv": "Date,Sales\n2021-03-04,1\n",
        "empty.csv": "",
        "_b.csv": "Date,Category,Sales\n2021-03-04,A,1\n",
        "_SUCCESS": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())

    panel = upload_folder_to_panel(spark, str(tmp_path / "in"), output)
    march, april = date(2021, 3, 1), date(2021, 4, 1)
    assert_same_rows(
        panel.drop("file_id"),
        [("A", march, 3, 2), ("B", april, 40, 2), ("B\nC", april, 16, 1)],
    )
    skipped = spark.read.parquet(f"{output}/skipped_files").collect()
    assert {row.file_name.rpartition("/")[2]: row.status for row in skipped} == {
        "lacking.csv": "no_category",
        "empty.csv": "no_header",
        "_b.csv": "hidden_name",
    }


def test_file_split_across_partitions_preserves_record_order(
    spark, tmp_path, many_partitions
):
    records = [
        f'{n},"line\nbreak"' if n % 7 == 0 else f"{n},plain" for n in range(3000)
    ]
    (tmp_path / "large.csv").write_text("\n".join(["a,b", *records]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        files, lines = read_upload_folder(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row.header_line for row in files.collect()] == ["a,b"]
    assert [row.line_text for row in lines.orderBy("line_no").collect()] == records


def test_missing_folder_raises(spark, tmp_path, output):
    with pytest.raises(MissingInputError):
        upload_folder_to_panel(spark, str(tmp_path / "absent"), output)


def test_dropped_entries_are_written_with_first_matching_reason(spark, output):
    entries = spark.createDataFrame(
        [
            (1, "2021-03", "A", "2"),
            (2, "soon", "A", "2"),
            (3, "soon", "A", "x"),
            (4, "2021-03", "A", "inf"),
        ],
        "entry_id bigint, order_date string, segment string, qty string",
    )
    assert_same_rows(entries_to_panel(entries, output), [("A", date(2021, 3, 1), 2, 1)])
    dropped_df = spark.read.parquet(f"{output}/dropped_entries").select(
        "entry_id", "reason"
    )
    assert_same_rows(dropped_df, [(2, "date"), (3, "measure"), (4, "measure")])
