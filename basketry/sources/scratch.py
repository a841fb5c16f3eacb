"""Folders that all machines share: checkpoints, and files that a job needs only while it runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def default_checkpoint_dir(master: str, warehouse: str) -> str:
    """`checkpoints` in the warehouse; an error on a cluster whose warehouse is Spark's default folder on the driver's own disk."""
    if not master.startswith("local") and warehouse.startswith("file:") and warehouse.rstrip("/").endswith("/spark-warehouse"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return warehouse.rstrip("/") + "/checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder the cluster configures (`spark.checkpoint.dir`); when none is
    set, a `checkpoints` folder under the catalog warehouse, which lives on the
    same shared storage as managed tables.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or default_checkpoint_dir(sc.master, spark.conf.get("spark.sql.warehouse.dir")))
    return sc.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """`df` written to the session's checkpoint folder and read from there, with its lineage cut.

    With `spark.cleaner.referenceTracking.cleanCheckpoints` Spark removes the files once nothing uses them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


@contextmanager
def shared_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder beside the session's checkpoints, which all machines share; it is removed at the end."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid4()}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        system.delete(hadoop_path, True)
