"""Data-quality checks: NULL keys, orphaned fact rows and table sizes.

Checks are declared as rows of a check table (``check_id, check_type,
check_name, table_name, column_name, ref_table, ref_column``): type 1 counts
NULLs of a column, type 2 counts fact rows whose key has no row in a
dimension, type 3 counts rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_COUNT, ORPHAN_COUNT, ROW_COUNT = 1, 2, 3


def unique_checks(checks: DataFrame) -> DataFrame:
    """One declaration per (type, table, column, reference), under its smallest id."""
    keys = ["check_type", "table_name", "column_name", "ref_table", "ref_column"]
    # Window partitions group NULLs together, as the declarations require.
    w = Window.partitionBy(*keys).orderBy("check_id")
    return checks.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def null_key_counts(df: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """NULL counts of ``columns`` in one pass, one row per (group, column).

    Empty strings are values, not NULLs. Every column gets a row, zeros included.
    """
    by = by or []
    if not columns:
        schema = T.StructType([*[df.schema[b] for b in by], T.StructField("column_name", T.StringType()),
                               T.StructField("null_count", T.LongType())])
        return df.sparkSession.createDataFrame([], schema)
    counts = df.groupBy(*by).agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}")
                                   for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                      for i, c in enumerate(columns)])
    return counts.select(*by, F.inline(pairs))


def orphan_count(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows whose ``fact_key`` has no equal ``dim_key`` (NULL keys count as orphans)."""
    keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (fact.groupBy(F.col(fact_key).alias("_k")).agg(F.count("*").alias("_n"))
            .join(keys, "_k", "left_anti")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_count")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def check_description(check_type: int, table: str, column: str | None, ref_table: str | None,
                      ref_column: str | None) -> str:
    """Readable text of what a check counts."""
    if check_type == NULL_COUNT:
        return f"rows of {table} without {column}"
    if check_type == ORPHAN_COUNT:
        return f"rows of {table} whose {column} is no {ref_column} of {ref_table}"
    return f"all rows of {table}"


def _can_run(check: dict, tables: dict[str, DataFrame]) -> bool:
    """Whether the tables and columns that a check names exist."""
    def has(table: str | None, column: str | None) -> bool:
        return table in tables and column in tables[table].columns
    if check["check_type"] == NULL_COUNT:
        return has(check["table_name"], check["column_name"])
    if check["check_type"] == ORPHAN_COUNT:
        return has(check["table_name"], check["column_name"]) and has(check["ref_table"], check["ref_column"])
    return check["table_name"] in tables


def run_checks(checks: list[dict], tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate declared checks against named tables.

    Returns ``check_id, check_type, check_name, table_name, column_name,
    ref_table, ref_column, query, row_number`` (the count), one row per check.
    NULL counts and the row count of one table are answered by a single
    aggregation pass over it. Orphans are counted per key first, so that keys
    and counts are shuffled, not the table's rows (a NULL key has no row in
    the dimension, so it counts as orphan).
    A check that names an unknown table or column is left out.
    """
    any_df = next(iter(tables.values()))
    spark = any_df.sparkSession
    by_table: dict[str, list[dict]] = {}
    for c in checks:
        if _can_run(c, tables):
            by_table.setdefault(c["table_name"], []).append(c)
    parts = []
    for table, group in by_table.items():
        df = tables[table]
        exprs, direct = [], []
        for c in group:
            if c["check_type"] == NULL_COUNT:
                exprs.append(F.count_if(F.col(c["column_name"]).isNull()))
            elif c["check_type"] == ORPHAN_COUNT:
                orphans = orphan_count(df, tables[c["ref_table"]], c["column_name"], c["ref_column"])
                parts.append(orphans.select(F.lit(c["check_id"]).cast("int").alias("check_id"),
                                            F.col("orphan_count").alias("row_number")))
                continue
            else:
                exprs.append(F.count("*"))
            direct.append(c)
        if not direct:
            continue
        counts = df.agg(*[e.cast("bigint").alias(f"n{i}") for i, e in enumerate(exprs)])
        pairs = F.array(*[F.struct(F.lit(c["check_id"]).cast("int").alias("check_id"),
                                   F.col(f"n{i}").alias("row_number")) for i, c in enumerate(direct)])
        parts.append(counts.select(F.inline(pairs)))
    meta = spark.createDataFrame(
        [(c["check_id"], c["check_type"], c["check_name"], c["table_name"], c.get("column_name"),
          c.get("ref_table"), c.get("ref_column"),
          check_description(c["check_type"], c["table_name"], c.get("column_name"), c.get("ref_table"),
                            c.get("ref_column")))
         for c in checks],
        "check_id int, check_type smallint, check_name string, table_name string, column_name string, "
        "ref_table string, ref_column string, query string")
    if not parts:
        return meta.withColumn("row_number", F.lit(None).cast("bigint")).limit(0)
    counts = reduce(DataFrame.unionByName, parts)
    return meta.join(F.broadcast(counts), "check_id")
