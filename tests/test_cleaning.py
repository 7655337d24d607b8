"""Tests for sales column detection and number and date parsing. All input is synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgertide.errors import MissingColumnError, MissingInputError
from ledgertide.functions.dates import parse_date, parse_year_month
from ledgertide.functions.numbers import parse_number
from ledgertide.jobs.exports import category_panel
from ledgertide.operators.cleaning import (
    SalesLayout,
    clean_sales_lines,
    standardize_columns,
)
from ledgertide.operators.free_form_dates import with_free_form_dates
from ledgertide.plans import ingest
from tests.comparing import assert_same_rows


def apply_parser(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(col("text"))).collect())


def test_parse_number_accepts_only_decimals_and_infinities(spark):
    expected = {
        " 5. ": 5.0,
        "-.5": -0.5,
        "+1E2": 100.0,
        "1e999": math.inf,
        "-INF": -math.inf,
    }
    expected |= dict.fromkeys(
        ["12d", "NaN", "0x1A", "1,204.50", "１２", "e5", ".", "", "5\n", None]
    )
    assert apply_parser(spark, parse_number, expected) == expected


def test_parse_date_requires_valid_date_and_full_match(spark):
    expected = {
        "2021-3-4T5:6:7": date(2021, 3, 4),
        " 2021/3 ": date(2021, 3, 1),
        "3/4/2021": date(2021, 3, 4),
        "25/03/2021": date(2021, 3, 25),
        "0001-1-1": date(1, 1, 1),
    }
    invalid_dates = [
        "2021-02-29",
        "2021-3-4 24:0:0",
        "0000-01-01",
        "2021-3-4x",
        "21-3-4",
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert apply_parser(spark, parse_date, expected) == expected


def test_day_first_falls_back_to_month_first(spark):
    expected = {"3/4/2021": date(2021, 4, 3), "3/25/2021": date(2021, 3, 25)}
    assert (
        apply_parser(spark, lambda text: parse_date(text, day_first=True), expected)
        == expected
    )


def test_parse_year_month_requires_exact_format(spark):
    expected = {"2021-3": date(2021, 3, 1), "2021-12": date(2021, 12, 1)}
    expected |= dict.fromkeys(
        [" 2021-03", "2021-03\n", "2021-13", "2021-03-01", "2021"]
    )
    assert apply_parser(spark, parse_year_month, expected) == expected


def test_builds_panel_from_dirty_csv(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "Order Date,Segment,Qty\n2020-01-05,A,10\n2020-01-20,A,5.5\n2020-01-25,A,abc\n"
        "2020-02-01,A,\n2020-03-02,A,-2\njunk,A,7\n2020-01-09,,4\n2020-01-09,N/A,1\n"
        "2020-01-10,B,NaN\n2020-01-11,B,12d\n2020-01-12,B,1e2\n"
    )
    assert_same_rows(
        category_panel(spark, str(tmp_path / "sales.csv")),
        [
            ("A", date(2020, 1, 1), 15.5, 2),
            ("A", date(2020, 3, 1), -2, 1),
            ("B", date(2020, 1, 1), 100, 1),
            ("nan", date(2020, 1, 1), 5, 2),
        ],
    )


def test_resolves_duplicate_and_case_variant_csv_headers(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        ",sales,Date,Category,Sales,Sales\n0,1,2020-01,A,2,3\n"
    )
    panel = category_panel(spark, str(tmp_path / "sales.csv"))
    assert_same_rows(panel, [("A", date(2020, 1, 1), 2, 1)])


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        category_panel(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("column", ["Date", "Cat", "Units"])
def test_missing_required_column_raises(spark, column):
    df = spark.createDataFrame([("2020-01", "A", "1")], ["Date", "Cat", "Units"])
    with pytest.raises(MissingColumnError):
        clean_sales_lines(df.drop(column))


def test_resolves_columns_by_priority_and_case_unless_overridden(spark):
    df = spark.createDataFrame(
        [("2020-01-05", "2021-02", "segment", "cat", 1, 2)],
        ["Date", "YearMonth", "Segment", "Cat", "sales", "Sales"],
    )
    assert_same_rows(clean_sales_lines(df), [("cat", 2, date(2021, 2, 1))])
    layout = SalesLayout(category="Segment", measure="sales", date="Date")
    assert_same_rows(clean_sales_lines(df, layout), [("segment", 1, date(2020, 1, 1))])


def test_accepts_mixed_date_formats_unless_format_is_specified(spark):
    texts = [
        "2021-04-03 10:15",
        "Apr-2021",
        "3.4.2021",
        "3/4/21",
        "20210403",
        "3 Apr 99",
        "soon",
    ]
    df = spark.createDataFrame(
        [(text, "A", 1) for text in texts], ["Date", "Cat", "Qty"]
    )
    lenient_df = clean_sales_lines(df, SalesLayout(day_first=True)).select(
        "period_start"
    )
    assert_same_rows(lenient_df, [(date(2021, 4, 1),)] * 5 + [(date(1999, 4, 1),)])
    strict_df = clean_sales_lines(df, SalesLayout(date_format="M.d.yyyy")).select(
        "period_start"
    )
    assert_same_rows(strict_df, [(date(2021, 3, 1),)])


def test_accepts_already_typed_columns(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 1, 31, 23, 59), 7, Decimal("1.25"))],
        "sold_at timestamp_ntz, Category int, Sales decimal(9, 2)",
    )
    assert_same_rows(clean_sales_lines(df), [("7", 1.25, date(2020, 1, 1))])


def test_infers_date_column_when_over_30_percent_of_rows_with_measure_parse(spark):
    rows = [
        ("A", "1", "2020-01" if n < 3 else "x", "2021-02" if n < 4 else None)
        for n in range(10)
    ]
    invalid_measure_rows = [("A", "none", "2020-01", None)] * 10
    df = spark.createDataFrame(
        rows + invalid_measure_rows, ["Category", "Sales", "x", "y"]
    )
    assert {row.raw_date for row in standardize_columns(df).collect()} == {
        "2021-02",
        None,
    }
    with pytest.raises(MissingColumnError):
        standardize_columns(df.drop("y"))


def parse_free_form_dates(spark, rows):
    entries = spark.createDataFrame(rows, "store_id bigint, order_date string")
    return {
        (row.store_id, row.order_date): row
        for row in with_free_form_dates(entries).collect()
    }


def test_parses_free_form_date_formats(spark):
    date_strings = [
        "14 Sep 2021",
        "Sep 14, 2021",
        "SEPTEMBER 14th 2021",
        "14th of Sept. 2021",
        "14-sep-2021",
        "Tuesday, 14 September 2021 9:30 pm",
        "14Sep2021",
        "20210914",
        "14.9.2021",
        "9/14/2021",
        "2021.09.14",
        " 2021-09-14T08:15:00.5+02:00 ",
        "2021 Sep 14",
        "9/14/21",
        "14-Sep-21",
        "14092021",
        "09142021",
        "20210914103000",
        "14 September 2021.",
        "2021-09-14 10:00:00 UTC",
    ]
    expected = dict.fromkeys(date_strings, date(2021, 9, 14))
    expected |= dict.fromkeys(
        ["Dec-2022", "202212", "12/2022", "2022/12"], date(2022, 12, 1)
    )
    expected |= {"Mar-21": date(2021, 3, 1), "20122021": date(2021, 12, 20)}
    invalid = [
        "31 Feb 2021",
        "Q3",
        "44562",
        "1232021",
        "2022-05-06x",
        "3 mayor 2021",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid)
    parsed = parse_free_form_dates(spark, [(1, text) for text in expected])
    assert {text: row.sale_date for (_, text), row in parsed.items()} == expected


def test_resolves_ambiguous_dates_by_store_then_table_then_convention(spark):
    unambiguous_rows = [
        (1, "25/3/2021"),
        (1, "26/3/2021"),
        (2, "3/25/2021"),
        (2, "25032021"),
    ]
    expected = {
        (2, "03042021"): (date(2021, 4, 3), "author"),
        (1, "3/4/2021"): (date(2021, 4, 3), "author"),
        (2, "3/4/2021"): (date(2021, 3, 4), "author"),
        (3, "3/4/2021"): (date(2021, 4, 3), "table"),
        (None, "3/4/2021"): (date(2021, 4, 3), "table"),
        (2, "3.4.2021"): (date(2021, 4, 3), "custom"),
        (1, "3-4-2021"): (date(2021, 3, 4), "custom"),
        (1, "4/4/2021"): (date(2021, 4, 4), "text"),
    }
    parsed = parse_free_form_dates(spark, unambiguous_rows + list(expected))
    assert {
        key: (parsed[key].sale_date, parsed[key].decided_by) for key in expected
    } == expected


def test_free_form_parser_accepts_superset_of_fixed_formats(spark, larger_sample_dir):
    free_form_df = ingest.parse_free_form_dates(spark, larger_sample_dir)
    by_id = {row.entry_id: row for row in free_form_df.collect()}
    fixed_rows = ingest.parse_dates(spark, larger_sample_dir).collect()
    assert all(
        by_id[r.entry_id].sale_date in (r.sale_date, r.day_first_date)
        for r in fixed_rows
    )
    assert sum(row.sale_date is not None for row in by_id.values()) > len(fixed_rows)
