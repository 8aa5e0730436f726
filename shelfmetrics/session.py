"""Session helpers: a tuned local session for tests and the shared work folder.

Jobs that publish tables, export snapshots or run streams need a folder that
every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
:func:`work_dir` reads that setting from the session and hands out a fresh
sub-folder per call, so concurrent runs never share output paths.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfmetrics") -> SparkSession:
    """A local session with AQE on, the UI off and UTC session time."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions target ``target_partition_bytes`` each
    (so a task's share fits executor memory with room for spills), with at
    least two tasks per core; adaptive execution then coalesces small
    partitions and splits skewed join partitions at run time.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, unless the job has given the
    context a checkpoint folder. In local mode, where no shared storage exists
    anyway, a private folder is created and given to the context, so that
    ``DataFrame.checkpoint()`` and later calls use it too.
    """
    sc, root = spark.sparkContext, spark.conf.get(CHECKPOINT_CONF, None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a shared folder is required for published outputs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmetrics-"))
    return root or sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shelfmetrics/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with ``os``."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that do not need each other at the same time; the first failure is raised once all have ended.

    Writing a small table keeps few cores busy, so the writes of one job share the cluster.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [one.result() for one in started]


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, survives executor loss (the
    files live on shared storage), and is columnar, so later passes read
    only the columns they need. The write's shuffle files are of no further
    use then, so Spark removes them at once instead of at some later
    garbage collection; a job of many steps needs the disk of its largest.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, name), spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_CONF, before)
    return spark.read.parquet(path)
