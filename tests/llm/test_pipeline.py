"""End-to-end corpus pipeline tests, running each stage on the previous stage's output."""

from pyspark.sql.functions import col, lit, sha2

import corpus_pipeline
from ledgertide.llm.secrets import MASK
from ledgertide.runtime import store
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, prose, sha256

LEAKED_TEXT = prose(50, 15)
# The token is a dummy test value.
SECRET_TEMPLATE = prose(51, 80) + ' token = "{}"'
CLEAN_DOCUMENTS = [(i, prose(i, 400)) for i in range(20)]
DIRTY_DOCUMENTS = [
    (20, prose(20, 400).replace(" ", " | ")),
    (21, "again and " * 40),
    (22, prose(3, 395)),
    (23, prose(4, 400)),
    (24, f"{prose(24, 60)} {LEAKED_TEXT}"),
    (25, SECRET_TEMPLATE.format(sha256("made up")[:40])),
    # Document 26 is dropped as too short before deduplication, so its near duplicate 27 is kept.
    (26, prose(26, 49)),
    (27, prose(26, 50)),
]


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.range(20).select(col("id").alias("doc_id"))
    labels.withColumns({"quality": lit(1), "toxic": lit(0)}).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, LEAKED_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_or_transforms_expected_documents(spark, output):
    write_tables(
        spark, output, [*CLEAN_DOCUMENTS, *DIRTY_DOCUMENTS, *EDGE_CASE_DOCUMENTS]
    )
    docs = spark.read.parquet(f"{output}/documents.parquet")
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], output)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    dropped_ids = [
        [20, 21, 26, 900, 901, 902, 903, 904, None, -7],
        [22, 23, 905],
        [24],
        [],
        [],
    ]
    for before, after, ids in zip(
        stage_dfs[:-1], stage_dfs[1:], dropped_ids, strict=True
    ):
        assert_same_rows(
            before.select("doc_id").exceptAll(after.select("doc_id")), zip(ids)
        )

    masked = SECRET_TEMPLATE.format(MASK)
    changed = stage_dfs[4].exceptAll(stage_dfs[3]).select("doc_id", "text", "n_chars")
    assert_same_rows(changed, [(25, masked, len(masked))])
    digests = stage_dfs[4].select("doc_id", sha2("text", 256))
    assert_same_rows(stage_dfs[5].select("doc_id", "decoded_sha256"), digests)


def test_empty_corpus_returns_empty_output(spark, output):
    write_tables(spark, output, [])
    tokens = corpus_pipeline.run(spark, output)
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert tokens.collect() == []
