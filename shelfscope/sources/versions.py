"""Stored tables that are replaced all at once.

Each write goes to a folder of its own beside the older ones.  Only when it is
complete a small marker file names it, which makes it the current version.  So a
run that fails while writing changes nothing for readers, a job may read the table
that it replaces, and a reader that began before a switch finishes on the old
version.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.tables import read_parquet, write_parquet

_MARKER = ".current"


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the complete versions under ``root``, oldest first."""
    files, hadoop_path = _folder(spark, root)
    found = files.globStatus(hadoop_path(f"{root.rstrip('/')}/version-*{_MARKER}")) or []
    return sorted(status.getPath().getName().removesuffix(_MARKER) for status in found)


def replace_table(df: DataFrame, root: str) -> None:
    """Write ``df`` as the new current version of the table at ``root``."""
    spark = df.sparkSession
    known = versions(spark, root)
    number = int(known[-1].split("-")[1]) + 1 if known else 1
    name = f"version-{number:08d}-{uuid.uuid4().hex}"
    write_parquet(df, f"{root.rstrip('/')}/{name}")
    files, hadoop_path = _folder(spark, root)
    files.create(hadoop_path(f"{root.rstrip('/')}/{name}{_MARKER}"), False).close()


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``."""
    known = versions(spark, root)
    if not known:
        raise FileNotFoundError(f"no complete version of a table at {root}")
    return read_parquet(spark, f"{root.rstrip('/')}/{known[-1]}")
