"""Profiling: row counts, group counts, missing rates, schemas, top values.

Every report is one distributed aggregation (with map-side partial
aggregation), or reads table metadata only.  Top-n reports use a distributed
top-k (``TakeOrderedAndProject``), never a global sort of all groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.operators.joins import hot_keys_of_counts, skew_aware_join


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` (every row counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_by_key(
    df: DataFrame, key: str, count_name: str = "reviews", distinct_of: Mapping[str, str] | None = None
) -> DataFrame:
    """Rows per key value, NULL being one group, plus optional distinct counts.

    ``distinct_of`` maps an output name to a column whose distinct non-NULL
    values are counted per group."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for out_name, column in (distinct_of or {}).items():
        aggs.append(F.count_distinct(F.col(column)).alias(out_name))
    return df.groupBy(key).agg(*aggs)


def distinct_values(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def _require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"column(s) not found in table: {', '.join(missing)}")


def _missing_pct(column: str, total: Column) -> Column:
    present = F.count(F.col(column)).cast("double")
    return F.try_multiply(F.lit(1.0) - F.try_divide(present, total), F.lit(100.0))


def missing_rates(
    df: DataFrame, columns=("brand", "title", "description"), suffix: str = "_missing_pct"
) -> DataFrame:
    """One row: ``(1 - non-NULL / rows) * 100`` per column; NULL on an empty table.

    Only NULL is missing; ``""``, empty lists and NaN are present.  An absent
    column is an error naming it."""
    _require_columns(df, columns)
    total = F.count(F.lit(1)).cast("double")
    return df.agg(*[_missing_pct(c, total).alias(f"{c}{suffix}") for c in columns])


def null_profile(df: DataFrame) -> DataFrame:
    """NULL percentage of every column, whatever its type, in table order.

    One aggregation pass computes all counts; the result is unpivoted into
    ``position, column_name, null_pct`` rows."""
    names = df.columns
    total = F.count(F.lit(1)).cast("double")
    aggs = [
        F.try_multiply(
            F.try_divide(F.count_if(F.col(f"`{n}`").isNull()).cast("double"), total),
            F.lit(100.0),
        ).alias(f"c{i}")
        for i, n in enumerate(names)
    ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(n).alias("column_name"),
                F.col(f"c{i}").alias("null_pct"),
            )
            for i, n in enumerate(names)
        ]
    )
    return wide.select(F.inline(entries))


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and SQL types in table order, from metadata only."""
    fields = df.schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), len(fields)) for i, f in enumerate(fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("column_count", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def top_values(df: DataFrame, column: str, n: int = 10, count_name: str = "count") -> DataFrame:
    """The ``n`` most frequent values (NULL counted as a value) with a 1-based rank.

    Ordered by count descending, then value ascending with NULL first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first()).limit(n)
    rank = F.row_number().over(
        ordered_window(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )
    return top.select(rank.cast("int").alias("rank"), column, count_name)


def ordered_window(*order: Column):
    """A window over all rows in one order; use it only on a few rows (after a limit)."""
    return Window.orderBy(*order)


def top_values_list(df: DataFrame, column: str, n: int = 10) -> Column:
    """The ``n`` most frequent values as one array of ``struct(value, count)``.

    Returned as a scalar subquery column, so it can sit beside other one-row
    aggregates without a join."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col(column).asc_nulls_first()).limit(n)
    ordered = F.sort_array(
        F.collect_list(
            F.struct(
                (-F.col("count")).alias("neg_count"),
                F.col(column).isNotNull().alias("has_value"),
                F.col(column).alias("value"),
                F.col("count").alias("count"),
            )
        )
    )
    as_list = F.transform(
        ordered, lambda e: F.struct(e["value"].alias(column), e["count"].alias("count"))
    )
    return top.agg(as_list.alias("top")).scalar()


def profile_table(
    df: DataFrame,
    category: str = "main_category",
    columns=("brand", "title", "description"),
    n: int = 10,
    top_name: str = "top_main_categories",
) -> DataFrame:
    """Row count, column count, missing rates and the most frequent categories, as one row."""
    _require_columns(df, columns)
    total = F.count(F.lit(1))
    return df.agg(
        total.alias("total_records"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        *[_missing_pct(c, total.cast("double")).alias(f"{c}_missing_pct") for c in columns],
    ).withColumn(top_name, top_values_list(df, category, n))


def preview(df: DataFrame, columns, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows under a total order, numbered from 1 (a repeatable preview)."""
    top = df.select(*columns).orderBy(*order_by).limit(n)
    position = F.row_number().over(ordered_window(*order_by)).cast("int")
    return top.select(position.alias("position"), *columns)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row: their rows and their distinct rows.

    Keys are counted first (a cheap aggregate over one column); only rows of
    repeated keys are then compared in full, so the wide rows of unique keys
    are never shuffled."""
    repeated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("records"))
        .filter(F.col("records") > 1)
    )
    hot = hot_keys_of_counts(repeated, key, "records")
    rows = skew_aware_join(df, repeated.select(key), key, "left_semi", hot=hot)
    distinct_rows = rows.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("copies")
    )
    distinct_per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_records")
    )
    return repeated.join(distinct_per_key, key).select(
        key, "records", "distinct_records"
    )
