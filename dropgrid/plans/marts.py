"""The published relations: five staging views and six marts at one instant.

publish_views registers them by name for SQL and BI clients;
snapshot_marts writes the six marts as tables, the equivalent of setting the
clock and rebuilding every view; smoke_checks is the deployment check.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.operators import disruptions as D
from dropgrid.operators import forecast as FC
from dropgrid.operators import kpis as K
from dropgrid.operators import staging as S
from dropgrid.operators import trips as TR
from dropgrid.sources.store import replace_table
from dropgrid.sources.tables import Tables


@dataclass
class Relation:
    name: str
    layer: str
    df: DataFrame


def staging_relations(t: Tables) -> list[Relation]:
    """The five staging relations of the tables."""
    return [
        Relation("stg_warehouses", "staging", S.stage_warehouses(t.warehouses)),
        Relation("stg_vehicles", "staging", S.stage_vehicles(t.vehicles)),
        Relation("stg_grid", "staging", S.stage_grid(t.grid_cells)),
        Relation("stg_orders", "staging", S.stage_orders(t.delivery_orders)),
        Relation("stg_events", "staging", S.stage_disruptions(t.disruptions, t.legacy_disruptions)),
    ]


def mart_relations(t: Tables, as_of=config.DEFAULT_AS_OF, trips: DataFrame | None = None) -> list[Relation]:
    """The six marts at `as_of`. `trips` may be a stored copy of the trip fact to build on."""
    events = S.distinct_disruptions(S.stage_disruptions(t.disruptions, t.legacy_disruptions))
    if trips is None:
        trips = TR.vehicle_trips(
            t.warehouses, t.grid_cells, t.vehicles, t.delivery_orders, t.disruptions, t.legacy_disruptions, as_of=as_of
        )
    facts = TR.order_sla(trips)
    return [
        Relation("fct_events_active", "mart", D.disruption_impacts(events, as_of)),
        Relation("fct_vehicle_trips", "mart", trips),
        Relation("fct_orders", "mart", facts),
        Relation("agg_kpis_warehouse", "mart", K.warehouse_kpis(facts, t.vehicles)),
        Relation("agg_kpis_vehicle", "mart", K.vehicle_kpis(trips)),
        Relation("fct_forecast_minute", "mart", FC.demand_forecast(t.warehouses, t.delivery_orders, as_of)),
    ]


def publish_views(spark: SparkSession, t: Tables, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Registers the eleven relations as views; one row per relation.

    Each relation is a temporary view of this session under its own name and
    a global temporary view (global_temp.<name>) that every session of the
    application, such as one serving BI clients, can query. The views are
    lazy: a client's query runs the relation's plan then.
    """
    rows = []
    for rel in staging_relations(t) + mart_relations(t, as_of):
        rel.df.createOrReplaceTempView(rel.name)
        rel.df.createOrReplaceGlobalTempView(rel.name)
        rows.append((rel.name, rel.layer, len(spark.table(rel.name).columns)))
    return spark.createDataFrame(rows, "relation string, layer string, column_count int")


def snapshot_marts(spark: SparkSession, t: Tables, as_of=config.DEFAULT_AS_OF, namespace: str = "delivery_marts") -> DataFrame:
    """Writes the six marts at `as_of` as tables of `namespace`; one row per mart with its row count.

    The trip fact is written first and the order fact and KPIs are built
    from the stored copy, which cuts their lineage and computes trips once.
    Writing again replaces every table.
    """
    counts = {}
    first = mart_relations(t, as_of)
    trips_table = f"{namespace}.fct_vehicle_trips"
    counts["fct_vehicle_trips"] = replace_table(first[1].df, trips_table)
    stored = spark.table(trips_table)
    for rel in mart_relations(t, as_of, trips=stored):
        if rel.name == "fct_vehicle_trips":
            continue
        counts[rel.name] = replace_table(rel.df, f"{namespace}.{rel.name}")
    order = [r.name for r in first]
    return spark.createDataFrame([(name, counts[name]) for name in order], "relation string, rows bigint")


class SmokeCheckFailed(RuntimeError):
    """A deployment smoke check did not pass."""


def smoke_checks(spark: SparkSession, t: Tables, as_of=config.DEFAULT_AS_OF, move_minutes: int = 30) -> DataFrame:
    """Orders exist, KPIs expose sla_rate and utilization, the forecast has rows,
    and after moving the clock the forecast reaches past the old instant.

    Raises SmokeCheckFailed when a check does not pass.
    """
    kpis = K.warehouse_kpis(TR.order_sla(mart_relations(t, as_of)[1].df), t.vehicles)
    required = {"sla_rate", "utilization"}
    moved = (datetime.fromisoformat(str(as_of)) + timedelta(minutes=move_minutes)).isoformat(sep=" ")
    forecast = FC.demand_forecast(t.warehouses, t.delivery_orders, as_of)
    later = FC.demand_forecast(t.warehouses, t.delivery_orders, moved)
    after = later.filter(F.col("ts") > F.lit(str(as_of)).cast("timestamp_ntz"))
    values = [
        ("orders_not_empty", t.delivery_orders.select(F.count(F.lit(1))).scalar(), 0),
        ("kpi_columns", F.lit(len(required & set(kpis.columns))), 1),
        ("forecast_not_empty", forecast.select(F.count(F.lit(1))).scalar(), 0),
        ("forecast_after_clock_move", after.select(F.count(F.lit(1))).scalar(), 0),
    ]
    parts = [
        spark.range(1).select(F.lit(name).alias("check"), value.cast("bigint").alias("value"), F.lit(floor).alias("_floor"))
        for name, value, floor in values
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("check", "value", (F.col("value") > F.col("_floor")).alias("passed"))
    rows = out.collect()
    failed = [r.check for r in rows if not r.passed]
    if failed:
        raise SmokeCheckFailed(f"smoke checks failed: {', '.join(failed)}")
    return spark.createDataFrame(rows, out.schema)
