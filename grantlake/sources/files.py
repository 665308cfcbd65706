"""File-system helpers through Hadoop's FileSystem API.

They work for any file system the cluster can reach (local, HDFS, object
stores) because they go through the session's Hadoop configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str, dirs: bool | None = None) -> list[str]:
    """Names of the entries of ``folder`` (files, folders or both)."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if dirs is None or bool(st.isDirectory()) == dirs:
            out.append(st.getPath().getName())
    return sorted(out)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` committed (``_SUCCESS``)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def move_folder(spark: SparkSession, made: str, target: str) -> None:
    """Rename a finished folder to ``target``, which must not exist yet."""
    source, fs = _fs(spark, made)
    goal, _ = _fs(spark, target)
    if fs.exists(goal) or not fs.rename(source, goal):
        raise FileExistsError(f"cannot move {made} to {target}")
