"""SparkSession builder with the library's default configuration."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, which wide CSV tables would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loads and batches repeat their plans, and can share compiled code under one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams write small checkpoints in every micro-batch; let Spark clean them up automatically.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If ``cores`` is set, run in local mode. Otherwise, the master and shuffle partition count are
    left to ``spark-submit``. All library functions also work with a user-provided session.
    """
    builder = SparkSession.builder.appName("ledgertide")
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=DEFAULT_SPARK_CONF | (settings or {})).getOrCreate()
