"""Runnable jobs: each reads a folder of base tables and returns one DataFrame.

Every function takes the session, the folder holding the Parquet tables
(warehouses, grid_cells, vehicles, delivery_orders, disruptions,
legacy_disruptions, clock_ticks, csv_drop_lines) and optional parameters.
The result is lazy; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import as_of_literal, band_weight, prep_minutes_expr
from dropgrid.operators import calibration as CA
from dropgrid.operators import depots as DP
from dropgrid.operators import dimensions as DIM
from dropgrid.operators import disruptions as D
from dropgrid.operators import fleet as FL
from dropgrid.operators import forecast as FC
from dropgrid.operators import kpis as K
from dropgrid.operators import quality as Q
from dropgrid.operators import quotes as QU
from dropgrid.operators import reports as R
from dropgrid.operators import rerouting as RR
from dropgrid.operators import roads as RO
from dropgrid.operators import shifts as SH
from dropgrid.operators import staging as S
from dropgrid.operators import tours as TO
from dropgrid.operators import trips as TR
from dropgrid.operators import zones as ZO
from dropgrid.plans import forecast_history as FH
from dropgrid.plans import history as H
from dropgrid.plans import learned_forecast as LF
from dropgrid.plans import marts as MT
from dropgrid.sources import csv_files as CF
from dropgrid.sources import csv_lines as CSV
from dropgrid.sources import store as ST
from dropgrid.sources.tables import load_tables
from dropgrid.streaming import common as LV
from dropgrid.streaming import live_kpis as LK
from dropgrid.streaming import orders as SO
from dropgrid.streaming import reports as SR

AS_OF = config.DEFAULT_AS_OF


# Staging ---------------------------------------------------------------


def stage_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouses with grid coordinates rounded to integers."""
    return S.stage_warehouses(load_tables(spark, folder).warehouses)


def stage_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles, every status kept."""
    return S.stage_vehicles(load_tables(spark, folder).vehicles)


def stage_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Grid cells, every status kept."""
    return S.stage_grid(load_tables(spark, folder).grid_cells)


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders plus the minute of the day of creation."""
    return S.stage_orders(load_tables(spark, folder).delivery_orders)


def stage_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Both disruption layouts in the canonical seven columns."""
    t = load_tables(spark, folder)
    return S.stage_disruptions(t.disruptions, t.legacy_disruptions)


def _disruptions(t) -> DataFrame:
    return S.distinct_disruptions(S.stage_disruptions(t.disruptions, t.legacy_disruptions))


# Dimensions ------------------------------------------------------------


def fleet_roster(
    spark: SparkSession,
    folder: str,
    size: int = config.FLEET_SIZE,
    capacity: int = config.FLEET_CAPACITY,
    speed_kmh: int = config.FLEET_SPEED_KMH,
) -> DataFrame:
    """A standard fleet: `size` identical active vehicles per warehouse."""
    return DIM.fleet_roster(load_tables(spark, folder).warehouses, size, capacity, speed_kmh)


def demand_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order with the day-part demand weight of its creation hour."""
    orders = S.distinct_orders(load_tables(spark, folder).delivery_orders, ["created_at"])
    return orders.select("order_id", "created_at", band_weight(F.col("created_at")).alias("band_weight"))


def orders_by_demand_band(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per pickup warehouse and demand band, with the band's share of the warehouse."""
    bands = S.distinct_orders(load_tables(spark, folder).delivery_orders, ["pickup_warehouse_id", "created_at"]).select(
        F.col("pickup_warehouse_id").alias("warehouse_id"), band_weight(F.col("created_at")).alias("band_weight")
    )
    counts = bands.groupBy("warehouse_id", "band_weight").agg(F.count(F.lit(1)).alias("orders"))
    totals = counts.groupBy("warehouse_id").agg(F.sum("orders").alias("_total"))
    return counts.join(totals, "warehouse_id").select(
        "warehouse_id", "band_weight", "orders", (F.col("orders") / F.col("_total")).alias("share")
    )


# Disruptions -------------------------------------------------------------


def flag_active(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every distinct disruption with is_active at `as_of`."""
    return D.flag_active(_disruptions(load_tables(spark, folder)), as_of)


def disruption_impacts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every distinct disruption with its activity and impact values at `as_of`."""
    return D.disruption_impacts(_disruptions(load_tables(spark, folder)), as_of)


def depot_penalty(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per distinct order, the largest active depot penalty at its warehouse."""
    t = load_tables(spark, folder)
    return D.depot_penalty(S.distinct_orders(t.delivery_orders, ["pickup_warehouse_id"]), _disruptions(t), as_of)


def weather_factor(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per distinct order, the active weather multiplier, never below 1."""
    t = load_tables(spark, folder)
    return D.weather_factor(S.distinct_orders(t.delivery_orders, ["pickup_warehouse_id"]), _disruptions(t), as_of)


def route_penalty(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per distinct order, the largest active closure penalty on its drop-off cell."""
    t = load_tables(spark, folder)
    return D.route_penalty(S.distinct_orders(t.delivery_orders, ["dropoff_cell_id"]), _disruptions(t), as_of)


def apply_disruptions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per distinct order, all three disruption effects at `as_of`."""
    t = load_tables(spark, folder)
    return D.apply_disruptions(S.distinct_orders(t.delivery_orders, ["pickup_warehouse_id", "dropoff_cell_id"]), _disruptions(t), as_of)


# Dispatch and trips -------------------------------------------------------


def _sequenced(t) -> DataFrame:
    return TR.sequence_orders(S.distinct_orders(t.delivery_orders, TR.DISPATCH_COLUMNS), S.stage_warehouses(t.warehouses))


def sequence_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders numbered within their pickup warehouse by creation time."""
    seq = _sequenced(load_tables(spark, folder))
    return seq.select("order_id", "pickup_warehouse_id", "created_at", "wh_lat", "wh_lon", "seq_in_wh")


def assign_vehicles(spark: SparkSession, folder: str, fleet_size: int = config.FLEET_SIZE) -> DataFrame:
    """Round-robin vehicle slot of each numbered order."""
    out = TR.assign_vehicles(_sequenced(load_tables(spark, folder)), fleet_size)
    return out.select("order_id", "pickup_warehouse_id", "seq_in_wh", "vehicle_index", "vehicle_id")


def _enriched(t) -> DataFrame:
    assigned = TR.assign_vehicles(_sequenced(t))
    return TR.enrich_trips(assigned, S.stage_grid(t.grid_cells), S.stage_vehicles(t.vehicles))


def enrich_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Assigned orders with drop-off coordinates and vehicle speed."""
    return _enriched(load_tables(spark, folder)).select(
        "order_id", "pickup_warehouse_id", "dropoff_cell_id", "vehicle_id", "x", "y", "wh_lat", "wh_lon", "base_speed_kmh"
    )


def travel_baseline(spark: SparkSession, folder: str, min_per_km: int = config.MIN_PER_KM) -> DataFrame:
    """Grid distance and undisturbed travel minutes per trip."""
    return TR.travel_baseline(_enriched(load_tables(spark, folder)), min_per_km).select(
        "order_id", "dist_km", "base_travel_min"
    )


def prep_minutes(spark: SparkSession, folder: str, signed: bool = True) -> DataFrame:
    """Repeatable preparation minutes per distinct order id."""
    ids = load_tables(spark, folder).delivery_orders.select("order_id").distinct()
    return ids.select("order_id", prep_minutes_expr(F.col("order_id"), signed).alias("prep_min"))


def vehicle_trips(
    spark: SparkSession,
    folder: str,
    as_of=AS_OF,
    signed: bool = True,
    include_future: bool = True,
    fleet_size: int = config.FLEET_SIZE,
    min_per_km: int = config.MIN_PER_KM,
) -> DataFrame:
    """The trip fact at `as_of`: vehicle, timeline and status per kept order."""
    t = load_tables(spark, folder)
    return TR.vehicle_trips(
        t.warehouses,
        t.grid_cells,
        t.vehicles,
        t.delivery_orders,
        t.disruptions,
        t.legacy_disruptions,
        as_of=as_of,
        signed=signed,
        include_future=include_future,
        fleet_size=fleet_size,
        min_per_km=min_per_km,
    )


def trip_timeline(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Total preparation, trip start, travel and expected delivery per trip."""
    return vehicle_trips(spark, folder, as_of).select(
        "order_id", "total_prep_min", "trip_start_at", "travel_min", "expected_delivery_at"
    )


def delivery_status(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Whether each trip counts as delivered or in progress at `as_of`."""
    return vehicle_trips(spark, folder, as_of).select("order_id", "expected_delivery_at", "status_asof")


def order_sla(spark: SparkSession, folder: str, as_of=AS_OF, sla_minutes: int = config.SLA_MINUTES) -> DataFrame:
    """The order fact with sla_met at the 45-minute service level."""
    return TR.order_sla(vehicle_trips(spark, folder, as_of), sla_minutes)


def order_sla_unsigned_prep(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The order fact with preparation from the unsigned hash (5 to 15 minutes)."""
    return TR.order_sla(vehicle_trips(spark, folder, as_of, signed=False))


# KPIs ------------------------------------------------------------------


def fleet_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Nominal fleet capacity per warehouse named by vehicles."""
    return K.fleet_capacity(load_tables(spark, folder).vehicles)


def warehouse_service(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Service KPIs per pickup warehouse with trips, before the capacity join."""
    return K.warehouse_service(TR.order_sla(vehicle_trips(spark, folder, as_of)))


def warehouse_kpis(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The flagship report: service, capacity and utilization per warehouse."""
    t = load_tables(spark, folder)
    return K.warehouse_kpis(TR.order_sla(vehicle_trips(spark, folder, as_of)), t.vehicles)


def warehouse_kpis_no_future(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Warehouse KPIs counting only orders placed no later than `as_of`."""
    t = load_tables(spark, folder)
    trips = vehicle_trips(spark, folder, as_of, include_future=False)
    return K.warehouse_kpis(TR.order_sla(trips), t.vehicles)


def vehicle_kpis(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per vehicle and pickup warehouse: mean travel and prep, share en route."""
    return K.vehicle_kpis(vehicle_trips(spark, folder, as_of))


def vehicle_load(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per vehicle at as_of: trips, trips in progress and their items against its capacity."""
    return K.vehicle_load(vehicle_trips(spark, folder, as_of), load_tables(spark, folder).vehicles)


# Forecast ----------------------------------------------------------------


def minute_spine(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every warehouse at each of the 60 minutes after `as_of`."""
    return FC.minute_spine(load_tables(spark, folder).warehouses, as_of)


def orders_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Order count per pickup warehouse and calendar minute."""
    return FC.orders_per_minute(S.distinct_orders(load_tables(spark, folder).delivery_orders, ["pickup_warehouse_id", "created_at"]))


def recent_rate(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean orders per non-empty minute over the 120 minutes before `as_of`."""
    return FC.recent_rate(load_tables(spark, folder).delivery_orders, as_of)


def minute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of the day each warehouse has ever had an order."""
    return FC.minute_profile(load_tables(spark, folder).delivery_orders)


def blend_forecast(spark: SparkSession, folder: str, as_of=AS_OF, alpha: float = config.FORECAST_ALPHA) -> DataFrame:
    """Blend of recent rate and minute-of-day profile per warehouse and future minute."""
    t = load_tables(spark, folder)
    spine = FC.minute_spine(t.warehouses, as_of)
    recent = FC.recent_rate(t.delivery_orders, as_of)
    prof = FC.minute_profile(t.delivery_orders, FC.horizon_minutes_of_day(as_of))
    return FC.blend_forecast(spine, recent, prof, alpha)


def demand_forecast(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The 60-minute demand forecast with running totals."""
    t = load_tables(spark, folder)
    return FC.demand_forecast(t.warehouses, t.delivery_orders, as_of)


def forecast_dense_rate(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The forecast with the recent rate averaged over all lookback minutes."""
    t = load_tables(spark, folder)
    return FC.demand_forecast(t.warehouses, t.delivery_orders, as_of, dense=True)


def forecast_mean_profile(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The forecast with the profile as mean orders per observed day."""
    t = load_tables(spark, folder)
    return FC.demand_forecast(t.warehouses, t.delivery_orders, as_of, profile="mean")


# Data quality --------------------------------------------------------------


def check_unique(spark: SparkSession, folder: str, table: str = "delivery_orders", column: str = "order_id") -> DataFrame:
    """Values of a key column that occur more than once."""
    return Q.check_unique(load_tables(spark, folder).table(table), column)


def check_not_null(spark: SparkSession, folder: str, table: str = "delivery_orders", column: str = "dropoff_cell_id") -> DataFrame:
    """Rows whose required column is NULL."""
    return Q.check_not_null(load_tables(spark, folder).table(table), column)


def check_relationship(
    spark: SparkSession,
    folder: str,
    child: str = "delivery_orders",
    column: str = "dropoff_cell_id",
    parent: str = "grid_cells",
    key: str = "cell_id",
) -> DataFrame:
    """Foreign-key values without a parent row."""
    t = load_tables(spark, folder)
    return Q.check_relationship(t.table(child), column, t.table(parent), key)


ORDER_NOT_NULL = ["created_at", "pickup_warehouse_id", "dropoff_cell_id", "items", "promised_at", "status"]


def check_constraints(spark: SparkSession, folder: str, target: str = "delivery_raw.delivery_orders_checked") -> DataFrame:
    """Primary key and NOT NULL constraints of the order table, one row each.

    The check gates a load: `target` is replaced with the orders only when
    every constraint passes, and left as it is otherwise.
    """
    orders = load_tables(spark, folder).delivery_orders
    # Seven rows: computed once, then both the gate and the caller read them.
    report = Q.check_constraints(orders, "order_id", ORDER_NOT_NULL)
    report = spark.createDataFrame(report.collect(), report.schema)
    ST.replace_table_if_valid(orders, target, report)
    return report


def check_not_empty(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Whether any order was placed no later than `as_of`."""
    orders = load_tables(spark, folder).delivery_orders
    return Q.check_not_empty(orders, "delivery_orders", F.col("created_at") <= as_of_literal(as_of))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eighteen declared data tests over the staged tables and the order fact."""
    t = load_tables(spark, folder)
    wh, veh, grid, orders = t.warehouses, t.vehicles, t.grid_cells, t.delivery_orders
    events = S.stage_disruptions(t.disruptions, t.legacy_disruptions)
    facts = TR.order_sla(vehicle_trips(spark, folder)).select("order_id")
    parts = [
        Q.table_rules(wh, "warehouses", ["warehouse_id"], ["warehouse_id"]),
        Q.table_rules(
            veh, "vehicles", ["vehicle_id"], ["vehicle_id", "warehouse_id"], [("warehouse_id", wh, "warehouse_id")]
        ),
        Q.table_rules(grid, "grid_cells", ["cell_id"], ["cell_id"]),
        Q.table_rules(
            orders,
            "delivery_orders",
            ["order_id"],
            ["order_id", "pickup_warehouse_id", "dropoff_cell_id"],
            [("pickup_warehouse_id", wh, "warehouse_id"), ("dropoff_cell_id", grid, "cell_id")],
        ),
        Q.table_rules(events, "disruptions", ["event_id"], ["event_id"]),
        Q.table_rules(facts, "order_sla", ["order_id"], ["order_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reports over trips ------------------------------------------------------


def sla_threshold_sweep(spark: SparkSession, folder: str, as_of=AS_OF, thresholds=(30, 45, 60)) -> DataFrame:
    """SLA rate per warehouse under several service-level thresholds."""
    return R.sla_threshold_sweep(vehicle_trips(spark, folder, as_of), thresholds)


def sla_by_demand_band(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """SLA rate per warehouse and day-part demand band: do the peaks miss the service level?"""
    return R.sla_by_demand_band(vehicle_trips(spark, folder, as_of))


def vehicle_slot_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Round-robin load per warehouse and the orders lost to missing vehicles or cells."""
    t = load_tables(spark, folder)
    return R.vehicle_slot_balance(TR.assign_vehicles(_sequenced(t)), t.grid_cells, t.vehicles)


def actual_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded delivery performance per warehouse and day: on-time rate and lateness."""
    orders = S.distinct_orders(
        load_tables(spark, folder).delivery_orders, ["pickup_warehouse_id", "created_at", "promised_at", "delivered_at"]
    )
    return R.actual_on_time(orders)


def status_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw status, orders whose status disagrees with their recorded delivery time."""
    return R.status_mismatch(S.distinct_orders(load_tables(spark, folder).delivery_orders, ["status", "delivered_at"]))


def cell_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and items per drop-off cell and hour of day, with the cell's position."""
    t = load_tables(spark, folder)
    orders = S.distinct_orders(t.delivery_orders, ["dropoff_cell_id", "created_at", "items"])
    return R.cell_demand(orders, t.grid_cells)


def disruption_exposure(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Trips and items each active, effective disruption touches."""
    t = load_tables(spark, folder)
    return R.disruption_exposure(vehicle_trips(spark, folder, as_of), D.disruption_impacts(_disruptions(t), as_of))


def disruption_delay(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Delay and SLA misses the active disruptions cause, per warehouse."""
    return R.disruption_delay(vehicle_trips(spark, folder, as_of))


def approx_delivery_quantiles(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Approximate p50, p90 and p99 of minutes from order to delivery per warehouse."""
    return R.approx_delivery_quantiles(vehicle_trips(spark, folder, as_of))


def approx_distinct_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct drop-off cells per warehouse and day."""
    return R.approx_distinct_cells(S.distinct_orders(load_tables(spark, folder).delivery_orders, ["pickup_warehouse_id", "created_at", "dropoff_cell_id"]))


# Many instants -------------------------------------------------------------


def _dispatched(t) -> DataFrame:
    return TR.dispatched_trips(t.delivery_orders, t.warehouses, t.grid_cells, t.vehicles)


def active_disruptions_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock tick and event type, the number of disruptions in force."""
    t = load_tables(spark, folder)
    return H.active_disruption_counts(_disruptions(t), t.clock_ticks)


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse KPIs at every clock tick, in one job."""
    t = load_tables(spark, folder)
    terms = H.clock_terms(_dispatched(t), _disruptions(t), t.clock_ticks, ["pickup_warehouse_id"])
    return H.warehouse_kpis_at(terms, K.fleet_capacity(t.vehicles))


def vehicle_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle KPIs at every clock tick, in one job."""
    t = load_tables(spark, folder)
    terms = H.clock_terms(_dispatched(t), _disruptions(t), t.clock_ticks, ["vehicle_id", "pickup_warehouse_id"], None)
    return H.vehicle_kpis_at(terms)


def clock_replay(spark: SparkSession, folder: str, as_of=AS_OF, steps: int = 48, step_minutes: int = 30) -> DataFrame:
    """Moves the clock in steps from `as_of` and records forecast and trip counts at each."""
    t = load_tables(spark, folder)
    instants = H.clock_steps(spark, as_of, steps, step_minutes)
    terms = H.clock_terms(_dispatched(t), _disruptions(t), instants, ["pickup_warehouse_id"])
    trips = terms.groupBy("tick_id").agg(
        F.sum("en_route").cast("bigint").alias("in_progress_trips"), F.sum("met").cast("bigint").alias("sla_met_trips")
    )
    spine = FH.spine_at(t.warehouses, instants)
    prev = F.col("as_of") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(step_minutes))
    rows = spine.groupBy("tick_id", "as_of").agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.when(F.col("tick_id") > 0, F.count_if(F.col("ts") > prev)).alias("rows_after_previous"),
    )
    out = rows.join(trips, "tick_id", "left")
    return out.select(
        F.col("tick_id").cast("int").alias("step"),
        "as_of",
        "forecast_rows",
        F.col("rows_after_previous").cast("bigint"),
        F.coalesce("in_progress_trips", F.lit(0)).cast("bigint").alias("in_progress_trips"),
        F.coalesce("sla_met_trips", F.lit(0)).cast("bigint").alias("sla_met_trips"),
    )


def forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """The 60-minute demand forecast as issued at every clock tick."""
    t = load_tables(spark, folder)
    fc = FH.forecast_at(t.warehouses, t.delivery_orders, t.clock_ticks)
    return fc.select("tick_id", "ts", "warehouse_id", "forecast_orders_per_min", "cum_forecast")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's next-hour forecast total against the orders that arrived."""
    t = load_tables(spark, folder)
    return FH.forecast_backtest(t.warehouses, t.delivery_orders, t.clock_ticks)


def fit_forecast_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse, the blend weight that best fits per-minute orders over the hourly ticks."""
    t = load_tables(spark, folder)
    hourly = t.clock_ticks.filter(F.col("label") == "hourly")
    return FH.fit_alpha(t.warehouses, t.delivery_orders, hourly)


# Planning -----------------------------------------------------------------


def simulate_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatches every order to a vehicle that is really free."""
    t = load_tables(spark, folder)
    return FL.simulate_fleet(t.delivery_orders, t.warehouses, t.grid_cells, t.vehicles)


def plan_tours(spark: SparkSession, folder: str, capacity: int = 10) -> DataFrame:
    """Tours with several stops for the orders of each warehouse and quarter hour."""
    t = load_tables(spark, folder)
    return TO.plan_tours(t.delivery_orders, t.warehouses, t.grid_cells, capacity)


def road_detours(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The shortest drive from each warehouse to the cells it delivers to, around closed ones."""
    t = load_tables(spark, folder)
    return RO.road_detours(t.delivery_orders, t.warehouses, t.grid_cells, t.disruptions, as_of)


def place_depots(spark: SparkSession, folder: str, depots: int = 10) -> DataFrame:
    """Where further depots would shorten the way to the customers most."""
    t = load_tables(spark, folder)
    return DP.place_depots(t.delivery_orders, t.warehouses, t.grid_cells, depots)


def eta_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery times as quoted when ordering against those recorded later."""
    t = load_tables(spark, folder)
    return QU.eta_backtest(t.warehouses, t.grid_cells, t.vehicles, t.delivery_orders, _disruptions(t))


def plan_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicles each warehouse needs in each hour of the day so that no order waits."""
    t = load_tables(spark, folder)
    return SH.plan_shifts(t.delivery_orders, t.warehouses, t.grid_cells, t.vehicles)


def draw_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Eight compact delivery zones of nearly equal work per warehouse."""
    t = load_tables(spark, folder)
    return ZO.draw_zones(t.delivery_orders, t.warehouses, t.grid_cells)


def reroute_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Which warehouse would have delivered each order soonest, and the minutes saved."""
    t = load_tables(spark, folder)
    return RR.reroute_orders(t.delivery_orders, t.warehouses, t.grid_cells, _disruptions(t))


def calibrate_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """What each disruption type and severity cost recorded deliveries, beside what the model assumes."""
    t = load_tables(spark, folder)
    return CA.calibrate_penalties(t.delivery_orders, t.warehouses, t.grid_cells, t.vehicles, _disruptions(t))


# Sources and sinks ---------------------------------------------------------


MalformedCsv = CSV.MalformedCsv


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order table under its declared schema, rows unchanged."""
    return load_tables(spark, folder).delivery_orders


def _drop_lines(t) -> DataFrame:
    return t.csv_drop_lines.distinct()


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parses every dropped orders.csv by position; any malformed line fails the read.

    The error names the first malformed file and line. One small aggregate
    finds it before any row is returned.
    """
    lines = CSV.data_lines(_drop_lines(load_tables(spark, folder)), "orders.csv")
    parsed = CSV.parse_lines(lines, CSV.ORDERS_LAYOUT)
    first_bad = parsed.filter(~F.col("accepted")).select(F.min(F.struct("file_name", "line_no", "reason")).alias("b")).first()
    if first_bad is not None and first_bad.b is not None:
        b = first_bad.b
        raise MalformedCsv(f"{b.file_name} line {b.line_no}: {b.reason}")
    return parsed.select("file_name", "line_no", *[f.name for f in CSV.ORDERS_LAYOUT])


def replace_table(spark: SparkSession, folder: str, target: str = "delivery_raw.delivery_orders") -> DataFrame:
    """Full refresh of `target` with every row of delivery_orders; one report row."""
    rows = ST.replace_table(load_tables(spark, folder).delivery_orders, target)
    return spark.createDataFrame([(target, rows)], "target string, rows_written bigint")


def csv_drop_load(spark: SparkSession, folder: str, namespace: str = "delivery_drops") -> DataFrame:
    """Loads each dropped file into its target table, all or nothing per file.

    An accepted file replaces the earlier rows of its folder; a rejected one
    leaves them untouched. Returns one row per file.
    """
    lines = _drop_lines(load_tables(spark, folder))
    report = CSV.file_report(lines)
    # One row per file: computed once, used to pick the loads and returned.
    files = spark.createDataFrame(report.collect(), report.schema)
    CF.load_accepted(lines, files, namespace)
    return files


def csv_quarantine_load(spark: SparkSession, folder: str, namespace: str = "delivery_lines") -> DataFrame:
    """Loads dropped files line by line: valid lines to their table, the rest to quarantine.

    Both tables are partitioned by drop folder and each load replaces only
    its folder's partition, so loading a folder twice gives the same tables.
    Returns one row per data line with accepted and reason.
    """
    lines = _drop_lines(load_tables(spark, folder))
    folder_col = CSV.folder_of(F.col("file_name")).alias("drop_folder")
    for target, part in CSV.parse_drop(lines).items():
        layout = CSV.LAYOUTS["orders.csv" if target == "delivery_orders" else "events.csv"][1]
        good = part.filter("accepted").select(*[f.name for f in layout], "file_name", "line_no", folder_col)
        ST.overwrite_partitions(good, f"{namespace}.{target}", ["drop_folder"])
    report = CSV.line_report(lines)
    rejected = report.filter(~F.col("accepted")).join(lines, ["file_name", "line_no"]).select(
        "file_name", "line_no", "line", "reason", folder_col
    )
    ST.overwrite_partitions(rejected, f"{namespace}.quarantine", ["drop_folder"])
    return report


def publish_views(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Registers the five staging and six mart relations as views by name."""
    return MT.publish_views(spark, load_tables(spark, folder), as_of)


def snapshot_marts(spark: SparkSession, folder: str, as_of=AS_OF, namespace: str = "delivery_marts") -> DataFrame:
    """Writes the six marts at `as_of` as tables and reports their row counts."""
    return MT.snapshot_marts(spark, load_tables(spark, folder), as_of, namespace)


def smoke_checks(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The deployment smoke test; raises if a check fails."""
    return MT.smoke_checks(spark, load_tables(spark, folder), as_of)


# Streams -------------------------------------------------------------------


def _stream_root(spark: SparkSession, job: str, source: str) -> str:
    return LV.state_root(spark, job, source)


def stream_orders_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts per warehouse and minute, maintained as orders stream in."""
    t = load_tables(spark, folder)
    source = t.path("delivery_orders")
    return SO.run_orders_per_minute(spark, source, _stream_root(spark, "orders_per_minute", source), LV.BACKLOG_BATCH)


def stream_order_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Streams orders through validation; reports repeated and problem orders."""
    t = load_tables(spark, folder)
    source = t.path("delivery_orders")
    root = _stream_root(spark, "order_validation", source)
    return SO.run_order_validation(spark, source, t.warehouses, t.grid_cells, root, LV.BACKLOG_BATCH)


def stream_warehouse_kpis(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The warehouse KPI report kept current while orders stream in."""
    t = load_tables(spark, folder)
    source = t.path("delivery_orders")
    root = _stream_root(spark, f"live_kpis_{str(as_of).replace(' ', 'T').replace(':', '')}", source)
    dims = (t.warehouses, t.grid_cells, t.vehicles, t.disruptions, t.legacy_disruptions)
    return LK.run_warehouse_kpis(spark, source, dims, root, as_of, LV.BACKLOG_BATCH)


def stream_csv_drops(spark: SparkSession, folder: str, namespace: str = "delivery_stream") -> DataFrame:
    """Loads each CSV drop once as it arrives; one row per file."""
    t = load_tables(spark, folder)
    source = t.path("csv_drop_lines")
    return SR.run_csv_drops(spark, source, _stream_root(spark, "csv_drops", source), namespace)


def stream_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The 60-minute forecast re-issued as orders stream in, at the stream's clock."""
    t = load_tables(spark, folder)
    source = t.path("delivery_orders")
    return SR.run_demand_forecast(spark, source, t.warehouses, _stream_root(spark, "rolling_forecast", source))


def learned_demand_forecast(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """A Poisson model of orders per warehouse and minute, trained on history before
    `as_of`, forecasting the 60 minutes after it."""
    t = load_tables(spark, folder)
    model = LF.fit(t.warehouses, t.delivery_orders, t.clock_ticks, as_of)
    instant = spark.range(1).select(F.lit(0).cast("bigint").alias("tick_id"), as_of_literal(as_of).alias("as_of"))
    fc = LF.forecast(model, t.warehouses, t.delivery_orders, instant)
    return fc.select("ts", "warehouse_id", "forecast_orders_per_min", "cum_forecast")
