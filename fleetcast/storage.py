"""Where jobs keep their outputs and how named tables are saved and read.

Jobs write to a folder given by the caller.  When a job runs without one it
uses a fresh sub-folder of the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster is a shared, fault-tolerant
file system.  Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, or its warehouse where none is set: both are shared on a cluster."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint directory for one job run."""
    return f"{checkpoint_root(spark)}/fleetcast/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def save_table(df: DataFrame, root: str, name: str, partition_by=None) -> str:
    """Write ``df`` as the named Parquet table, replacing an earlier version."""
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_and_read(df: DataFrame, root: str, name: str, partition_by=None) -> DataFrame:
    """Save a named table and return it read back, which also cuts lineage."""
    spark = df.sparkSession
    save_table(df, root, name, partition_by)
    return read_table(spark, root, name)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that Spark uses for a path, and the path on it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    files, found = hadoop_path(spark, path)
    return files.exists(found)


def fingerprint(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """A short key from the names, sizes and modification times of input files or folders, and from settings."""
    entries = []
    for path in paths:
        files, found = hadoop_path(spark, path)
        listed = files.listFiles(found, True)
        while listed.hasNext():
            entry = listed.next()
            entries.append(f"{entry.getPath()}|{entry.getLen()}|{entry.getModificationTime()}")
    return hashlib.sha1("\n".join([*sorted(entries), settings]).encode()).hexdigest()[:16]
