"""Read, write and deduplicate WARC (web archive) files.

Among records with the same payload, the first stays a response and the rest become revisit records
that reference it. Deduplication uses only the headers: they are grouped by payload digest, reduced
to the first record, and joined back. Tasks stream files through PyArrow in small batches.
"""

import gzip
import io
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertide.errors import WorkspaceError
from ledgertide.llm.tasks import (
    ARROW_BATCH_BYTES,
    Batches,
    map_batches,
    open_file_system,
)
from ledgertide.llm.text import text_or_empty
from ledgertide.llm.warc_format import format_warcinfo, format_record, parse_records
from ledgertide.operators.joins import size_aware_join
from ledgertide.runtime import store, materialize_with_stats
from ledgertide.sources import files

# Below this payload size, a revisit's extra headers take more space than deduplication saves.
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 3

RECORD_SCHEMA = (
    "record_type string, record_id string, date string, url string, page_id bigint, "
    "payload_digest string, refers_to_record string, refers_to_url string, refers_to_date string, "
    "http_head binary, payload binary, payload_bytes bigint"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Approximate in-memory size of a parsed record, excluding its payload.
_HEADER_BYTES = 1024


def _format_warc_date(timestamp: datetime | None = None) -> str:
    return (
        (timestamp or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _dedup_sort_key() -> Column:
    """Return the sort key for duplicates: page id (nulls last), then date, then record id."""
    return struct(isnull("page_id"), "page_id", "date", "record_id")


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build one response record per row from ``page_id``, ``url`` and ``html``.

    ``captured_at`` defaults to now. Null html becomes an empty payload and a null url becomes
    ``about:blank``. Other columns are ignored. Record ids are derived from the content and date, so
    they are stable across task retries.
    """
    date = _format_warc_date(captured_at)
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        lit("response").alias("record_type"),
        lit(date).alias("date"),
        coalesce("url", lit("about:blank")).alias("url"),
        col("page_id").cast("bigint"),
        concat(lit("sha256:"), sha2(payload, 256)).alias("payload_digest"),
        *[
            lit(None).cast("string").alias(f"refers_to_{x}")
            for x in ("record", "url", "date")
        ],
        format_string(_HTTP_HEADER_TEMPLATE, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
        length(payload).cast("bigint").alias("payload_bytes"),
    )
    record_hash = sha2(concat_ws(" ", "date", "payload_digest", "url", "page_id"), 256)
    uuid_format = (r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>")
    return records.withColumn("record_id", regexp_replace(record_hash, *uuid_format))


def deduplicate(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Convert records with duplicate payloads of at least ``min_bytes`` to revisit records.

    The original is the response with the lowest page id (nulls last), with ties broken by earliest
    date and then lowest record id. Rows with the original's record id stay responses. Existing
    revisits are repointed to the original, or left unchanged if their payload is not in the input.
    A response that declares the original's digest but has different bytes keeps its payload.
    """
    columns = ["record_type", "record_id", "page_id", "url", "date", "payload_bytes"]
    checksum = xxhash64("payload").alias("checksum")
    headers = store(records.select("payload_digest", checksum, *columns))
    is_candidate = (col("record_type") == "response") & (
        col("payload_bytes") >= min_bytes
    )
    original = struct("record_id", "url", "date", "checksum")
    first = min_by(original, when(is_candidate, _dedup_sort_key()))
    payloads = headers.groupBy("payload_digest").agg(
        first.alias("first"), count("*").alias("n")
    )
    originals = materialize_with_stats(
        payloads.where("n > 1 AND first IS NOT NULL").drop("n")
    )
    matched = size_aware_join(headers, originals, ["payload_digest"], hot_keys=True)
    duplicates = matched.where("record_type = 'revisit' OR checksum = first.checksum")
    revisits = (
        duplicates.where("record_id != first.record_id")
        .select("record_id", "first")
        .distinct()
    )

    def replace_if_revisit(value: Column, column: str) -> Column:
        return when(isnotnull("first"), value).otherwise(col(column))

    replacements = {
        "record_type": lit("revisit"),
        "refers_to_record": col("first.record_id"),
        "refers_to_url": col("first.url"),
        "refers_to_date": col("first.date"),
        "payload": lit(None),
    }
    joined = size_aware_join(
        records, materialize_with_stats(revisits), ["record_id"], "left"
    )
    updates = {
        column: replace_if_revisit(value, column)
        for column, value in replacements.items()
    }
    return joined.withColumns(updates).drop("first")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the first response with the same digest.

    Adds ``refers_to``, the page id of that response. Revisits with no matching response keep a null
    payload.
    """
    records = store(records)
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    responses = records.where(~is_revisit)
    revisit_digests = materialize_with_stats(
        revisits.select("payload_digest").distinct()
    )
    original = struct("payload", "payload_bytes", col("page_id").alias("refers_to"))
    originals = materialize_with_stats(
        size_aware_join(
            responses, revisit_digests, ["payload_digest"], "left_semi", hot_keys=True
        )
        .groupBy("payload_digest")
        .agg(min_by(original, _dedup_sort_key()).alias("original"))
        .select("payload_digest", "original.*")
    )
    headers = revisits.drop("payload", "payload_bytes")
    resolved = size_aware_join(
        headers, originals, ["payload_digest"], "left", hot_keys=True
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def write_archives(records: DataFrame, output_dir: str) -> int:
    """Write one ``.warc.gz`` file per partition to a new directory and return the record count.

    Each record is a separate gzip member, as indexing tools expect. Tasks write to a hidden
    temporary file and rename it on completion, so a lost executor leaves no partial archive.
    """
    spark = records.sparkSession
    if files.exists(spark, output_dir):
        raise WorkspaceError(f"{output_dir} already exists.")
    location = files.qualify_path(spark, output_dir)
    date = _format_warc_date()

    def write_partition(batches: Batches) -> Batches:
        file_system, directory = open_file_system(location)
        file_system.create_dir(directory)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        n_records = 0
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as sink:
            sink.write(
                gzip.compress(format_warcinfo(file_name, date), GZIP_LEVEL, mtime=0)
            )
            for batch in batches:
                n_records += len(batch)
                for record in batch.to_pylist():
                    sink.write(
                        gzip.compress(format_record(record), GZIP_LEVEL, mtime=0)
                    )
        file_system.move(temp_path, f"{directory}/{file_name}")
        yield pa.record_batch({"n_records": [n_records]})

    totals = (
        map_batches(records, write_partition, "n_records bigint")
        .agg(F.sum("n_records"))
        .first()
    )
    files.write_text_atomic(spark, f"{output_dir}/_SUCCESS", "")
    return totals[0] or 0


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files at ``path``.

    Payload sizes are computed and declared SHA-256 digests are verified even when payloads are not
    returned. A corrupt file fails the job with an error naming the file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(location: str) -> Batches:
        file_system, file_path = open_file_system(location)
        pending, n_bytes = [], 0
        with file_system.open_input_stream(file_path, compression="detect") as source:
            for record in parse_records(io.BufferedReader(source, 2**20)):
                pending.append(record if with_payloads else record | {"payload": None})
                n_bytes += _HEADER_BYTES + len(pending[-1]["payload"] or b"")
                if n_bytes >= ARROW_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, schema)
                    pending, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, schema)

    def read_files(batches: Batches) -> Batches:
        for location in (
            name for batch in batches for name in batch["path"].to_pylist()
        ):
            try:
                yield from read_file(location)
            except (OSError, ValueError) as error:
                raise ValueError(f"{location} cannot be read: {error}") from error

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths_df = reader.load(files.require_input(spark, path)).select("path")
    return map_batches(paths_df, read_files, RECORD_SCHEMA)


def deduplicate_archives(spark: SparkSession, source: str, target: str) -> int:
    """Deduplicate the archives at ``source`` by payload and write them to a new directory."""
    return write_archives(deduplicate(read_archives(spark, source)), target)
