"""Spark session setup and helpers for checkpointing intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Deduplication has nearly one group per row, so the first-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Iterations and micro-batches reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application has a single classpath; disabling isolation lets streams reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the Spark session. Cluster sizing is left to `spark-submit` or `conf`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | dict(conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    `spark.checkpoint.dir` must be accessible to all executors. Only local sessions may leave the
    directory unset, in which case a temporary one is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_both(first_df: DataFrame, second_df: DataFrame) -> list[DataFrame]:
    """Checkpoint two DataFrames together so that a shared shuffle runs only once."""
    left = first_df.select(F.struct("*").alias("a"))
    right = second_df.select(F.struct("*").alias("b"))
    combined = materialize(left.unionByName(right, allowMissingColumns=True))
    return [
        combined.filter(F.col(column).isNotNull()).select(f"{column}.*")
        for column in combined.columns
    ]


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so large results benefit from compression and column pruning."""
    path = make_scratch_path(df.sparkSession, "spool")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame to the shuffle partition count.

    Adaptive query execution sizes partitions by bytes and would coalesce it into very few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
