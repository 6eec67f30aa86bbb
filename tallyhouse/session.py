"""Spark session configuration and helpers shared by all jobs."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Performance tuning only; results never depend on these settings.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps have no statistics, which would prevent data skipping for filters on load times.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A build generates more classes than the default codegen cache holds, and many differ only in their stage id.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Inferred not-null filters on typed columns would parse the source strings a second time.
    "spark.sql.constraintPropagation.enabled": "false",
    # With the default skew thresholds, a single task could end up with ten million narrow rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A local session plans, compiles and runs everything in one JVM, usually on small datasets.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=20",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=768m",
)
LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "4m",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Parquet v2 uses delta encoding for ids and timestamps.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
}

_NARROW_ROWS_PER_FILE = 250_000


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if master.startswith("local") else {}
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest configured heap size among the session's JVMs, in bytes."""
    sc = spark.sparkContext
    conf_keys = ["spark.driver.memory"]
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        conf_keys.append("spark.executor.memory")
    sizes = (
        re.match(r"\s*(\d+)([bkmgtp]?)", sc.getConf().get(key, "1g").lower())
        for key in conf_keys
    )
    return min(int(size[1]) * 1024 ** "bkmgtp".index(size[2] or "m") for size in sizes)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    parent: str | None = None,
    about_rows: int | None = None,
    **options: str,
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``parent`` (default: the shared folder) and read it back.

    The result survives executor loss, and its size on disk lets Spark choose a join strategy. ``about_rows`` is an
    estimated row count used to coalesce a narrow result, avoiding the small files that a partition count sized for
    the widest table would produce. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    if about_rows is not None:
        df = df.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                about_rows // _NARROW_ROWS_PER_FILE,
            )
        )
    folder = f"{parent or get_shared_folder(spark)}/step-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or run statistics, whose size is known to the optimizer."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
