"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings this library is tuned for; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "riskframe", driver_memory: str = "16g"
) -> SparkSession:
    """A session for local runs and tests: UI off, adaptive execution on.

    In local mode the driver JVM runs every task, so its memory is the one
    that matters; it only applies when this call starts the JVM.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``. Only a local session may go
    without one; it then gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="riskframe-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and returns a DataFrame reading it.

    Used where one intermediate result feeds several branches of a plan: it
    is computed once, later stages start from the stored copy (with real file
    sizes for the planner's join choices), and a lost executor does not force
    recomputation from the source.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cuts/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored size of the given files or folders, from file-system metadata only."""
    total = 0
    for path in paths:
        jvm = spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total


def size_for_input(spark: SparkSession, total_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``total_bytes``.

    Starts with one shuffle partition per ``partition_bytes`` of input (at
    least 200) and lets adaptive execution coalesce small ones and split
    skewed ones, so partitions stay near the advisory size and fit executor
    memory whatever the scale. Returns the settings it applied.
    """
    partitions = max(200, -(-total_bytes // partition_bytes))
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }
    for k, v in conf.items():
        spark.conf.set(k, v)
    return conf
