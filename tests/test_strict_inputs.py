"""Long and malformed CSV fields, files with other columns, and replaced tables. All rows are made up for the test."""

import tempfile
import uuid

import pytest
from pyspark.sql import types as T
from pyspark.sql.catalog import Catalog
from dropgrid.sources.store import replace_table
from dropgrid.sources.tables import SchemaMismatch, scan_table

EVENT = "{id},{kind},low,2025-01-01 10:00:{sec},2025-01-01 11:00:00,,{cells}"


def test_every_file_of_a_table_is_checked(spark):
    folder = tempfile.mkdtemp(prefix="dropgrid-files-")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.IntegerType())])
    spark.createDataFrame([(1, 2)], schema).write.mode("append").parquet(f"{folder}/t")
    assert scan_table(spark, f"{folder}/t", schema).count() == 1
    spark.createDataFrame([(1,)], "a int").write.mode("append").parquet(f"{folder}/t")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, f"{folder}/t", schema)


def test_replacing_a_table_brings_its_new_columns(spark):
    target = f"replaced_{uuid.uuid4().hex}"
    replace_table(spark.createDataFrame([(1,)], "a int"), target)
    replace_table(spark.createDataFrame([(1, "x")], "a int, b string"), target)
    assert [tuple(r) for r in spark.table(target).collect()] == [(1, "x")]


@pytest.mark.parametrize("managed", [True, False])
def test_rows_of_other_columns_never_cost_the_old_ones(spark, managed, monkeypatch):
    target = f"replaced_{uuid.uuid4().hex}"
    first = spark.createDataFrame([(1,), (2,)], "a int")
    if managed:
        first.write.saveAsTable(target)
    else:
        replace_table(first, target)
    other = spark.createDataFrame([("x",)], "b string")

    def refuse(*args, **kwargs):
        raise OSError("no new table")

    with monkeypatch.context() as patched:
        patched.setattr(Catalog, "createTable", refuse)
        with pytest.raises(OSError):
            replace_table(other, target)
    assert sorted(r.a for r in spark.table(target).collect()) == [1, 2]
    replace_table(other, target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("x",)]
    (earlier,) = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{target}_until_")]
    assert sorted(r.a for r in spark.table(earlier).collect()) == [1, 2]
    # A managed table with the same columns is switched in place.
    replace_table(spark.createDataFrame([("y",)], "b string"), target)
    assert [tuple(r) for r in spark.table(target).collect()] == [("y",)]
