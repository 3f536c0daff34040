"""Writing tables: full refresh with a single switch, and per-folder partitions.

A full refresh writes the new rows to a fresh version folder first and only
then points the catalog table at it. Until that switch readers see the old
version, and a failed write leaves the old version in place. Earlier version
folders are left for a retention job; this code never deletes data it did
not write in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _split(target: str) -> tuple[str | None, str]:
    parts = target.split(".")
    if len(parts) == 1:
        return None, parts[0]
    if len(parts) == 2:
        return parts[0], parts[1]
    raise ValueError(f"target must be 'table' or 'namespace.table': {target}")


def table_root(spark: SparkSession, target: str, location: str | None = None) -> str:
    """Folder holding the partitions of `target`: `location`, or one under the warehouse."""
    if location:
        return location.rstrip("/")
    ns, name = _split(target)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{ns}.db/{name}" if ns else f"{warehouse}/{name}"


def versions_root(spark: SparkSession, target: str, location: str | None = None) -> str:
    """Folder holding the versions of `target`: `location`, or one of its own beside the warehouse's tables."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return location.rstrip("/") if location else f"{warehouse}/table_versions/{target}"


def ensure_namespace(spark: SparkSession, target: str) -> None:
    """Creates the namespace of `target` when it has one and it is absent."""
    ns, _ = _split(target)
    if ns:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")


def _columns(schema) -> list[tuple[str, str]]:
    return sorted((f.name, f.dataType.simpleString()) for f in schema.fields)


def replace_table(df: DataFrame, target: str, location: str | None = None) -> int:
    """Replaces all rows of `target` with `df`; returns the number of rows written.

    Creates the namespace and the table if absent. The rows go to a new
    version folder outside any table's own folder; the catalog then switches the
    table to it in one step. A table that had other columns keeps its rows under
    the name `<target>_until_<version>`, and gets its own name back if the new
    table cannot be made. No table is ever dropped.
    """
    spark = df.sparkSession
    ensure_namespace(spark, target)
    version = f"v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
    path = f"{versions_root(spark, target, location)}/{version}"
    df.write.mode("errorifexists").parquet(path)
    rows = spark.read.schema(df.schema).parquet(path).count()
    if not spark.catalog.tableExists(target):
        spark.catalog.createTable(target, path=path, source="parquet", schema=df.schema)
    elif _columns(spark.table(target).schema) == _columns(df.schema):
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
        spark.catalog.refreshTable(target)
    else:
        earlier = f"{target}_until_{version}"
        spark.sql(f"ALTER TABLE {target} RENAME TO {earlier}")
        try:
            spark.catalog.createTable(target, path=path, source="parquet", schema=df.schema)
        except Exception:
            spark.sql(f"ALTER TABLE {earlier} RENAME TO {target}")
            raise
    return rows


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], location: str | None = None) -> None:
    """Writes `df` into `target`, replacing only the partitions present in `df`.

    Loading the same partition twice leaves the same rows. The table is
    created (with the namespace) if absent.
    """
    spark = df.sparkSession
    ensure_namespace(spark, target)
    root = f"{table_root(spark, target, location)}/data"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )
    if not spark.catalog.tableExists(target):
        # Declared rather than inferred: an empty first load writes no file.
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE {target} ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{root}'")
    spark.catalog.recoverPartitions(target)
    spark.catalog.refreshTable(target)


def replace_table_if_valid(df: DataFrame, target: str, checks: DataFrame, location: str | None = None) -> bool:
    """Replaces `target` with `df` only when every row of `checks` has passed.

    `checks` is a constraint report with a boolean `passed` column; it is
    reduced to one flag on the cluster. Returns whether the table was
    replaced; on any failure the stored table is left untouched.
    """
    failed = checks.filter(~checks["passed"]).limit(1).count()
    if failed:
        return False
    replace_table(df, target, location)
    return True
