"""Data quality checks.

The row-returning checks give the offending keys or rows, so an empty result
means the check passed. The report functions run many checks as
aggregations, one pass per table, and return one row per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of `column` in more than one row, with their occurrences."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is NULL, unchanged; repeats appear as often as in the input."""
    return df.filter(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-null child values with no parent row, and how many child rows hold each."""
    parents = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    orphans = child.filter(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.groupBy(column).agg(F.count(F.lit(1)).alias("child_rows"))


def check_constraints(df: DataFrame, primary_key: str, not_null: list[str]) -> DataFrame:
    """Primary-key and NOT NULL enforcement before a load, one row per constraint.

    For the primary key, every row whose key is NULL or shared with another
    row violates it, exact repeats included. The NOT NULL counts come from
    one aggregation pass.
    """
    shared = (
        df.groupBy(primary_key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.sum(F.when(F.col(primary_key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))).alias("_v")
        )
    )
    pk_row = shared.select(
        F.lit("primary_key").alias("constraint"),
        F.lit(primary_key).alias("column_name"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("violating_rows"),
    )
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    stack = ", ".join(f"'{c}', `{c}`" for c in not_null)
    nn_rows = counts.selectExpr(f"stack({len(not_null)}, {stack}) as (column_name, violating_rows)").select(
        F.lit("not_null").alias("constraint"), "column_name", F.col("violating_rows").cast("bigint")
    )
    return pk_row.unionByName(nn_rows).withColumn("passed", F.col("violating_rows") == 0)


def check_not_empty(df: DataFrame, relation: str, predicate: Column | None = None) -> DataFrame:
    """One row: relation, matching_rows (repeats counted) and passed (matching_rows > 0)."""
    cond = F.lit(True) if predicate is None else predicate
    return df.agg(F.count_if(cond).cast("bigint").alias("matching_rows")).select(
        F.lit(relation).alias("relation"), "matching_rows", (F.col("matching_rows") > 0).alias("passed")
    )


def table_rules(
    df: DataFrame,
    relation: str,
    unique: list[str] = (),
    not_null: list[str] = (),
    relationships: list[tuple[str, DataFrame, str]] = (),
) -> DataFrame:
    """The declared tests of one table as rows (test, relation, column_name, failures).

    The NOT NULL and relationship counts come from one pass over the table:
    each parent key set is reduced to its distinct keys and left-joined, so a
    child row is never repeated. Each unique test is one grouping pass.
    """
    flagged = df
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null]
    for i, (col, parent, key) in enumerate(relationships):
        keys = parent.select(F.col(key).alias(col)).filter(F.col(col).isNotNull()).distinct().withColumn(f"_p{i}", F.lit(True))
        flagged = flagged.join(keys, col, "left")
        aggs.append(F.count_if(F.col(col).isNotNull() & F.col(f"_p{i}").isNull()).alias(f"rel_{col}"))
    rows = []
    if aggs:
        counts = flagged.agg(*aggs)
        entries = [F.struct(F.lit("not_null").alias("test"), F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("failures")) for c in not_null]
        entries += [
            F.struct(F.lit("relationships").alias("test"), F.lit(c).alias("column_name"), F.col(f"rel_{c}").alias("failures"))
            for c, _, _ in relationships
        ]
        rows.append(counts.select(F.inline(F.array(*entries))))
    for c in unique:
        dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
        rows.append(dup.select(F.lit("unique").alias("test"), F.lit(c).alias("column_name"), "failures"))
    out = reduce(DataFrame.unionByName, rows)
    return out.select(
        "test", F.lit(relation).alias("relation"), "column_name", F.col("failures").cast("bigint").alias("failures")
    ).withColumn("passed", F.col("failures") == 0)
