"""Session helpers: where jobs may write their working tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for working tables and stream checkpoints.

    ``spark.checkpoint.dir`` names it.  Where that is unset, it lies in the
    warehouse, which every executor can reach as well.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_quench").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's reliable checkpoints at the shared folder; returns it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/quench-{name}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def table_stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Path and file-name filter to stream the raw table ``name`` stored under ``folder``.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of files is streamed from that folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    fs, hadoop_path = _file_system(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return folder, f"{name}.parquet"
