"""Queries for ingesting the stores' CSV uploads and manual entries."""

from pyspark.sql import DataFrame, SparkSession

from ledgertide.functions.text import MISSING_TOKENS
from ledgertide.jobs import ingest
from ledgertide.operators import entries, uploads
from ledgertide.operators.cleaning import CATEGORY_NAMES, DATE_NAMES, MEASURE_NAMES
from ledgertide.operators.free_form_dates import with_free_form_dates
from ledgertide.plans.inputs import holdout_sql
from ledgertide.runtime import make_run_path, store
from ledgertide.sources.tables import read_table


def _read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manual_entries", costly_rows=True)


def _read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files_df = read_table(spark, data_dir, "upload_files")
    return files_df, read_table(spark, data_dir, "upload_lines", costly_rows=True)


def parse_number_sql(text_expr: str) -> str:
    """Build SQL that parses a string as a double, returning null if it is not numeric."""
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    trimmed = f"trim({text_expr}, ' ')"
    return f"""
        CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"""


def _date_candidates_sql(text_expr: str) -> str:
    """Build SQL that lists one parsed date per supported format, with null where parsing fails."""
    year, month_or_day = "[0-9]{4}", "[0-9]{1,2}"
    time_of_day = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
    patterns_by_format = {
        "%Y-%m-%d %H:%M:%S": f"{year}-{month_or_day}-{month_or_day}[ T]{time_of_day}",
        "%Y-%m-%d": f"{year}-{month_or_day}-{month_or_day}",
        "%Y-%m": f"{year}-{month_or_day}",
        "%Y/%m/%d": f"{year}/{month_or_day}/{month_or_day}",
        "%Y/%m": f"{year}/{month_or_day}",
        "%m/%d/%Y": f"{month_or_day}/{month_or_day}/{year}",
        "%d/%m/%Y": f"{month_or_day}/{month_or_day}/{year}",
    }
    trimmed = f"trim({text_expr}, ' ')"
    parse_exprs = [
        f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND NOT contains({trimmed}, '0000')
                 THEN try_strptime(replace({trimmed}, 'T', ' '), '{date_format}')::DATE END"""
        for date_format, pattern in patterns_by_format.items()
    ]
    return f"[{', '.join(parse_exprs)}]"


def _split_fields_sql(line_expr: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""
        CASE WHEN {line_expr} <> '' AND regexp_full_match({line_expr}, '{field_pattern}(,{field_pattern})*') THEN [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all({line_expr} || ',', '{field_pattern},', 1)
        ] END"""


def _header_position_sql(candidate_names: tuple[str, ...]) -> str:
    return f"coalesce({', '.join(f'list_position(header, {name!r})' for name in candidate_names)})"


_MONTH_FIRST_DATE_SQL = (
    "coalesce(dates[1], dates[2], dates[3], dates[4], dates[5], dates[6], dates[7])"
)

ENTRY_CTES = f"""
    entries AS (
        SELECT *, {_MONTH_FIRST_DATE_SQL} AS sale_date
        FROM (SELECT *, {parse_number_sql("qty")} AS sales, {_date_candidates_sql("order_date")} AS dates
              FROM manual_entries)
    )"""

UPLOAD_CTES = f"""
    headers AS (SELECT *, {_split_fields_sql("header_line")} AS header FROM upload_files),
    split AS (SELECT *, {_split_fields_sql("line_text")} AS fields FROM upload_lines),
    records AS (
        SELECT file_id, line_no, header,
               [CASE WHEN field NOT IN {MISSING_TOKENS} THEN field END FOR field IN fields] AS cells
        FROM split JOIN headers USING (file_id) WHERE len(fields) <= len(header)
    ),
    scanned AS (
        SELECT file_id, line_no, unnest(range(1, len(header) + 1))::INT AS column_no,
               unnest(header) AS column_name, unnest(cells) AS cell
        FROM records
    ),
    by_name AS (
        SELECT *, {_header_position_sql(CATEGORY_NAMES)} AS category_no,
               {_header_position_sql(MEASURE_NAMES)} AS sales_no,
               {_header_position_sql(DATE_NAMES)} AS named_no
        FROM headers
    ),
    measured AS (
        SELECT file_id, line_no, cells, {parse_number_sql("cells[sales_no]")} AS sales
        FROM records JOIN by_name USING (file_id) WHERE sales IS NOT NULL
    ),
    by_content AS (
        SELECT file_id, min(column_no) AS content_no FROM (
            SELECT file_id, column_no FROM scanned SEMI JOIN measured USING (file_id, line_no)
            GROUP BY 1, 2
            HAVING 10 * count(*) FILTER (regexp_matches(cell, '[0-9][0-9][-/][0-9]')) > 3 * count(*)
        ) GROUP BY 1
    ),
    layouts AS (
        SELECT *, coalesce(named_no, content_no) AS date_no,
               CASE WHEN header IS NULL THEN 'no_header' WHEN category_no IS NULL THEN 'no_category'
                    WHEN sales_no IS NULL THEN 'no_sales' WHEN date_no IS NULL THEN 'no_date'
                    ELSE 'ok' END AS status
        FROM by_name LEFT JOIN by_content USING (file_id)
    ),
    uploaded AS (
        SELECT *, coalesce(CASE WHEN day_first THEN dates[7] END, {_MONTH_FIRST_DATE_SQL}) AS sale_date
        FROM (
            SELECT file_id, line_no, sales, day_first, named_no,
                   coalesce(cells[category_no], 'nan') AS category,
                   {_date_candidates_sql("cells[date_no]")} AS dates
            FROM measured JOIN layouts USING (file_id) WHERE status = 'ok'
        )
    )"""


def coerce_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manual entry quantities as numbers, dropping non-numeric entries."""
    entries_df = read_table(spark, data_dir, "manual_entries")
    return entries.with_sales(entries_df).select("entry_id", "qty", "sales")


COERCE_SALES_SQL = f"""
    WITH {ENTRY_CTES} SELECT entry_id, qty, sales FROM entries WHERE sales IS NOT NULL
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manual entry dates as both month-first and day-first, dropping unparseable entries."""
    parsed_df = entries.with_dates(_read_entries(spark, data_dir))
    return parsed_df.select("entry_id", "sale_date", "day_first_date", "period_start")


PARSE_DATES_SQL = f"""
    WITH {ENTRY_CTES}
    SELECT entry_id, sale_date,
           coalesce(dates[1], dates[2], dates[3], dates[4], dates[5], dates[7], dates[6])
               AS day_first_date,
           date_trunc('month', sale_date)::DATE AS period_start
    FROM entries WHERE sale_date IS NOT NULL
"""


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's free-form date, reporting the detected format and how it was resolved."""
    entries_df = _read_entries(spark, data_dir).select(
        "entry_id", "store_id", "order_date"
    )
    return with_free_form_dates(entries_df)


def entries_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate manual entries into monthly sales per segment, quarantining unparseable entries."""
    return ingest.entries_to_panel(
        _read_entries(spark, data_dir), make_run_path(spark, "entries")
    )


ENTRIES_TO_PANEL_SQL = f"""
    WITH {ENTRY_CTES}
    SELECT coalesce(segment, 'nan') AS category,
           date_trunc('month', sale_date)::DATE AS period_start,
           sum(sales) AS sales, count(*) AS n_rows
    FROM entries WHERE isfinite(sales) AND sale_date IS NOT NULL GROUP BY 1, 2
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploads into one row per cell with its column name, quarantining malformed records."""
    return ingest.scan_uploads(
        *_read_uploads(spark, data_dir), make_run_path(spark, "csv-scan")
    )


CSV_SCAN_SQL = f"WITH {UPLOAD_CTES} SELECT * FROM scanned"


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded column's type and whether it can be used as a model feature."""
    return uploads.infer_column_types(*_read_uploads(spark, data_dir))


CSV_COLUMN_TYPES_SQL = f"""
    WITH {UPLOAD_CTES},
    declared AS (
        SELECT file_id, unnest(range(1, len(header) + 1))::INT AS column_no,
               unnest(header) AS column_name
        FROM headers
    )
    SELECT file_id, column_no, column_name, count(line_no) AS n_rows,
           count(line_no) - count(cell) AS n_missing,
           CASE count(cell)
               WHEN 0 THEN 'empty'
               WHEN count(*) FILTER (regexp_full_match(trim(cell, ' '), '[+-]?[0-9]{{1,18}}'))
                   THEN 'integer'
               WHEN count({parse_number_sql("cell")}) THEN 'double'
               WHEN count(*) FILTER (regexp_full_match(cell, '[Tt]rue|TRUE|[Ff]alse|FALSE'))
                   THEN 'boolean'
               ELSE 'string'
           END AS inferred_type,
           inferred_type NOT IN ('empty', 'string') AS is_feature
    FROM declared LEFT JOIN scanned USING (file_id, column_no, column_name) GROUP BY 1, 2, 3
"""


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the category, sales and date columns of each upload."""
    return uploads.resolve_layouts(*_read_uploads(spark, data_dir)).select(
        "file_id",
        "category_column",
        "sales_column",
        "date_column",
        "date_found_by",
        "status",
    )


RESOLVE_COLUMNS_SQL = f"""
    WITH {UPLOAD_CTES}
    SELECT file_id, header[category_no] AS category_column, header[sales_no] AS sales_column,
           header[date_no] AS date_column,
           CASE WHEN named_no > 0 THEN 'name' WHEN date_no > 0 THEN 'content' END AS date_found_by,
           status
    FROM layouts
"""


def upload_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's first date format and count the records that enforcing it would drop."""
    files_df, lines_df = _read_uploads(spark, data_dir)
    return uploads.detect_date_formats(
        lines_df, store(uploads.resolve_layouts(files_df, lines_df))
    )


UPLOAD_DATE_FORMATS_SQL = f"""
    WITH {UPLOAD_CTES},
    formats AS (
        SELECT file_id, arg_min(
            CASE WHEN day_first AND dates[7] IS NOT NULL THEN 7
                 ELSE list_position(dates, sale_date) END,
            line_no
        )::INT AS format_no
        FROM uploaded WHERE sale_date IS NOT NULL GROUP BY 1
    )
    SELECT file_id, format_no, count(dates[format_no]) AS n_matching,
           count(sale_date) - n_matching AS n_other_form,
           count(line_no) - count(sale_date) AS n_unreadable
    FROM layouts LEFT JOIN formats USING (file_id) LEFT JOIN uploaded USING (file_id)
    WHERE status = 'ok' GROUP BY 1, 2
"""


def uploads_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly sales per upload and category, quarantining files missing a required column."""
    return ingest.uploads_to_panel(
        *_read_uploads(spark, data_dir), make_run_path(spark, "uploads")
    )


UPLOADS_TO_PANEL_SQL = f"""
    WITH {UPLOAD_CTES}
    SELECT file_id, category, date_trunc('month', sale_date)::DATE AS period_start,
           sum(sales) AS sales, count(*) AS n_rows
    FROM uploaded WHERE isfinite(sales) AND sale_date IS NOT NULL GROUP BY 1, 2, 3
"""


def training_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resolved columns, dropped records and split sizes for each upload's training run."""
    return ingest.report_training_runs(
        *_read_uploads(spark, data_dir), make_run_path(spark, "run-report")
    )


TRAINING_RUN_REPORT_SQL = f"""
    WITH {UPLOAD_CTES},
    used AS (SELECT * FROM uploaded WHERE isfinite(sales) AND sale_date IS NOT NULL),
    panel AS (
        SELECT *, min(n_months) OVER (PARTITION BY file_id) AS shortest FROM (
            SELECT file_id, category, date_trunc('month', sale_date)::DATE AS period_start,
                   count(*) OVER (PARTITION BY file_id, category) AS n_months,
                   rank() OVER (PARTITION BY file_id, category ORDER BY min(sale_date)) AS month_no
            FROM used GROUP BY 1, 2, 3
        )
    ),
    warm AS (SELECT * FROM panel WHERE month_no > CASE WHEN shortest > 6 THEN 6 ELSE 3 END),
    counts AS (
        SELECT file_id, count(*) FILTER (kind = 'line') AS lines,
               count(*) FILTER (kind = 'record') AS loaded,
               count(*) FILTER (kind = 'finite') AS finite, count(*) FILTER (kind = 'used') AS kept,
               count(shortest) AS months, min(shortest) AS least,
               count(*) FILTER (NOT is_holdout) AS train, count(*) FILTER (is_holdout) AS held,
               min(period_start) FILTER (is_holdout) AS holdout_start,
               max(period_start) FILTER (is_holdout) AS holdout_end
        FROM (
            SELECT file_id, 'file' AS kind FROM upload_files
            UNION ALL BY NAME SELECT file_id, 'line' AS kind FROM upload_lines
            UNION ALL BY NAME SELECT file_id, 'record' AS kind FROM records
            UNION ALL BY NAME SELECT file_id, 'finite' AS kind FROM measured WHERE isfinite(sales)
            UNION ALL BY NAME SELECT file_id, 'used' AS kind FROM used
            UNION ALL BY NAME SELECT file_id, shortest FROM panel
            UNION ALL BY NAME SELECT file_id, period_start, is_holdout
                              FROM ({holdout_sql("warm", "file_id")})
        ) GROUP BY 1
    )
    SELECT layouts.file_id,
           CASE WHEN status <> 'ok' THEN status WHEN ok.held = 0 THEN 'no_months'
                WHEN ok.train = 0 THEN 'empty_train' ELSE 'ok' END AS status,
           header[category_no] AS category_column, header[sales_no] AS sales_column,
           header[date_no] AS date_column, counts.loaded AS n_loaded,
           counts.lines - counts.loaded AS n_skipped, ok.loaded - ok.finite AS n_bad_sales,
           ok.finite - ok.kept AS n_bad_date, ok.kept AS n_used, ok.months AS n_panel,
           CASE WHEN ok.least > 6 THEN '3,6' WHEN ok.least > 3 THEN '3' WHEN ok.least > 0 THEN '2'
               END AS roll_windows,
           ok.months - ok.train - ok.held AS n_warm_up, ok.train AS n_train, ok.held AS n_holdout,
           ok.holdout_start, ok.holdout_end
    FROM layouts JOIN counts ON counts.file_id = layouts.file_id
    LEFT JOIN counts ok ON ok.file_id = layouts.file_id AND status = 'ok'
"""
