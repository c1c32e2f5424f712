"""Session settings and shared locations.

Jobs read their scratch and output locations from the session: the checkpoint
folder named by ``spark.checkpoint.dir`` (a shared folder on a cluster) is the
root for checkpoints, and the warehouse root defaults to a folder beside it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution with skew-join
# splitting, and partition coalescing after shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "arrearspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration if needed.

    ``spark.checkpoint.dir`` is read first. When it is unset, a folder under
    the SQL warehouse location is used. On a cluster that must not be a local
    path, because each executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and (":" not in warehouse or warehouse.startswith("file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace_root(spark: SparkSession) -> str:
    """Root folder for warehouse builds, models and exports of this library.

    ``spark.arrearspark.workspace`` wins when set; otherwise a folder beside the
    checkpoint folder.
    """
    configured = spark.conf.get("spark.arrearspark.workspace", None)
    if configured:
        return configured.rstrip("/")
    ckpt = checkpoint_dir(spark).rstrip("/")
    parent = ckpt.rsplit("/", 1)[0] if "/" in ckpt else ckpt
    return parent + "/arrearspark"


def workspace_for(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A stable folder for one purpose over the present files of one input folder.

    A rerun over the same files replaces what an earlier run wrote; changed files get a new
    folder, so that no build or model of older ones is taken for theirs.
    """
    return f"{workspace_root(spark)}/{purpose}/{input_fingerprint(spark, data_dir)}"


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A short key of all files under a folder, however deep: their names, lengths and times."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(data_dir).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(jvm.org.apache.hadoop.fs.Path(data_dir), True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Rows that one task groups or sorts. Tables that repeat themselves are small in storage, so a share of
# their bytes may hold many millions of rows.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks among which ``rows`` rows are dealt, so that the memory of each does not grow with the input."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``, which must exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path))
