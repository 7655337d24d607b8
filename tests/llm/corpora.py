"""Small synthetic corpora, including edge-case rows for the corpus operators."""

import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket candidates content count digest first kept key_hash key_id n_tokens n_words node owner "
    "position redacted row score secrets spans start term token token_ids words"
).split()

_SYLLABLES = "an ble ea en er ha he in nd on or ou re sh st th ti é ü ñ".split()


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "ÉCOLE École école İ ß no break \x1c \x85 \x00 😀😀 漢字、かな。"),
    (905, prose(905, 120)),
    (905, prose(905, 120)),
    (906, prose(906, 70)),
    (906, prose(907, 70)),
    (None, prose(908, 80)),
    (None, None),
    (-7, "line\n\nline\r\nline\n \n \nline\n#*$%&|<>"),
    (2**62, prose(909, 20_000)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for _, text in rows], pa.int64()
            ),
        }
    )
    extra_cols = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return (text or "").encode().lower().split()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
