"""Session-level helpers: where durable intermediate output goes, and reliable checkpoints.

Jobs that must survive executor loss cut their lineage by writing to the shared folder the
cluster names in ``spark.checkpoint.dir``. The folder is read from the session. Where it is unset,
a local session gets a private temporary folder and a cluster a folder in its default file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, setting one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = _default_root(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _default_root(spark: SparkSession) -> str:
    """A new folder that all executors of this session can reach."""
    sc = spark.sparkContext
    if sc.master.split("[")[0] == "local":
        return tempfile.mkdtemp(prefix="tidepool-checkpoints-")
    fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{fs.getHomeDirectory()}/tidepool-checkpoints-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's durable output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once and keep it as a Parquet table in the checkpoint folder.

    Later actions read the table instead of recomputing, a lost executor does not force a
    recomputation from the sources, and the lineage is cut at this point.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new file to any file system that Spark reaches."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        for at in range(0, len(data), 1 << 20):
            stream.write(data[at:at + (1 << 20)])
    finally:
        stream.close()


def remove_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
