"""Reading source tables, writing Parquet, and choosing where job output goes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The tables a review-catalog data folder holds, one Parquet dataset each.
REVIEW_RAW = "review_raw"
ITEM_RAW = "item_raw"
REVIEW_LANDED = "review_landed"
ITEM_LANDED = "item_landed"
JSONL_LINES = "jsonl_lines"
STOP_WORDS = "stop_words"
SOURCE_TABLES = (REVIEW_RAW, ITEM_RAW, REVIEW_LANDED, ITEM_LANDED, JSONL_LINES, STOP_WORDS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, directories or globs, on any Hadoop file system."""
    return spark.read.parquet(*paths)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: tuple[str, ...] = (),
    max_rows_per_file: int | None = None,
    replace_partitions_only: bool = False,
) -> None:
    """Write ``df`` as Parquet, replacing what was there.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); other partitions stay untouched.
    ``max_rows_per_file`` caps the rows of every written file."""
    writer = df.write.mode("overwrite")
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts.

    It is the session's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  Only when neither is set and Spark runs in local
    mode is a fresh local folder made and registered as the checkpoint dir."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shelfscope-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


# Folders handed out by fresh_output_path in this process.
_own_paths: set[str] = set()


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work root."""
    path = f"{shared_work_root(spark)}/shelfscope/{name}-{uuid.uuid4().hex}"
    _own_paths.add(path)
    return path


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Remove an intermediate folder that :func:`fresh_output_path` named in this run, and no other."""
    if path not in _own_paths:
        raise ValueError(f"not an intermediate folder of this run: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _own_paths.discard(path)
