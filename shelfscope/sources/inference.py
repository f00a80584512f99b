"""JSON Lines to typed Parquet without a declared schema.

Spark sums up the types of each part of the files and merges the summaries, so the
schema covers all records.  Where values of a field differ in type, the column is text
and holds each value as it is written; numbers keep all their digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.sources import jsonl
from shelfscope.sources.tables import fresh_output_path, read_parquet, remove_own_output, write_parquet

# Decimal numbers of up to this many digits come back from a double as they were.
_DOUBLE_DIGITS = 15


def _plain(kind: T.DataType) -> T.DataType:
    """``kind`` with short decimals as doubles and whole numbers as longs, at any depth."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(field.name, _plain(field.dataType)) for field in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_plain(kind.elementType))
    if isinstance(kind, T.DecimalType) and kind.scale and kind.precision <= _DOUBLE_DIGITS:
        return T.DoubleType()
    return kind


def exact_session(spark: SparkSession) -> SparkSession:
    """A session in which names that differ only in case are different and numbers become text as written."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set("spark.sql.json.enableExactStringParsing", "true")
    return session


def inferred_schema(session: SparkSession, path: str) -> T.StructType:
    """The schema of the records in ``path``, with a column for every top-level field that occurs.

    Fields that are always null, or always an object without fields, are text."""
    lines = session.read.option("lineSep", "\n").text(path)
    names = sorted(row.field for row in lines.select(F.explode(F.json_object_keys("value")).alias("field")).distinct().collect())
    options = {**jsonl.STRICT_JSON, "prefersDecimal": "true", "lineSep": "\n"}
    found = {field.name: _plain(field.dataType) for field in session.read.options(**options).json(path).schema}
    return T.StructType([T.StructField(name, found.get(name, T.StringType())) for name in names])


def write_inferred(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the well-formed ``lines`` as records to ``output_path``, replacing it, and describe its columns.

    Returns ``field``, ``rows`` (of the whole table) and ``filled_rows`` (not null) for
    each column.  Nested values stay nested.  Without a well-formed line the output is
    left as it was and nothing is returned."""
    spark = lines.sparkSession
    session = exact_session(spark)
    staged, report = fresh_output_path(spark, "json-records"), fresh_output_path(spark, "written-columns")
    lines.where(jsonl.is_well_formed(F.col("line"))).select(jsonl.object_text(F.col("line"))).write.text(staged)
    schema = inferred_schema(session, staged)
    if schema.fields:
        write_parquet(session.read.schema(schema).options(**jsonl.STRICT_JSON).option("lineSep", "\n").json(staged), output_path)
    remove_own_output(spark, staged)
    described = "field string, rows bigint, filled_rows bigint"
    if not schema.fields:
        return spark.createDataFrame([], described)
    written = read_parquet(session, output_path)
    filled = [F.struct(F.lit(name).alias("field"), F.count(F.lit(1)).alias("rows"), F.count(F.col("`" + name.replace("`", "``") + "`")).alias("filled_rows")) for name in schema.names]
    write_parquet(written.agg(F.array(*filled).alias("columns")).select(F.inline("columns")), report)
    return read_parquet(spark, report)
