"""KPIs at many instants in one job.

Vehicle numbering, distance and preparation never depend on the clock, so
trips are dispatched once. What changes with the instant t is small: the
depot penalty d and weather multiplier m of each warehouse, the closure
penalty r of each closed cell, and which trips are still under way.

The KPIs are therefore assembled from sums that do not grow with the number
of instants:

* per group (warehouse, or vehicle and warehouse): trips n, preparation
  sum P, for each possible multiplier m the travel sum of ceil(base * m),
  and for each possible (m, threshold) the trips whose prep +
  ceil(base * m) is within the threshold;
* per group and closed cell, the same counts, used to correct for closures;
* trips under way at t: those that cannot have arrived yet (their earliest
  possible arrival is after t) are counted with running sums over hours;
  only trips whose arrival window [earliest, latest) contains t are
  evaluated one by one, through an hour-keyed range join.

The result equals a separate single-instant run at each instant, but the
work is one pass over the trips plus work proportional to the instants
times the groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.functions import add_minutes, exact_mean, exact_ratio
from dropgrid.operators.disruptions import Effects, reduce_effects, with_impacts
from dropgrid.plans.instants import hour_key, instant_keys, join_instants_in_range
from dropgrid.session import materialize

# Every value the clock-dependent terms can take, from the impact tables.
MULTIPLIERS = sorted({config.WEATHER_NEUTRAL, *config.WEATHER_MULTIPLIER.values()})
DEPOT_VALUES = sorted({0, *config.DEPOT_PENALTY_MIN.values()})
ROUTE_VALUES = sorted({0, *config.ROUTE_PENALTY_MIN.values()})


def thresholds(sla_minutes: int) -> list[int]:
    """Every remaining SLA allowance sla - depot - route that can occur."""
    return sorted({sla_minutes - d - r for d in DEPOT_VALUES for r in ROUTE_VALUES})


def _index_of(col: Column, values: Sequence) -> Column:
    """0-based position of `col` among `values` (which it is known to be in)."""
    expr = None
    for i, v in enumerate(values):
        lit = F.lit(v).cast("decimal(18,2)") if isinstance(v, Decimal) else F.lit(v)
        cond = col == lit
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _travel_at(m: Decimal) -> Column:
    return F.ceil(F.col("base_travel_min") * F.lit(m).cast("decimal(18,2)")).cast("bigint")


def instant_effects(disruptions: DataFrame, instants: DataFrame) -> Effects:
    """Effect tables keyed by tick_id for disruptions (distinct, staged) and instants."""
    active = join_instants_in_range(with_impacts(disruptions), F.col("starts_at"), F.col("ends_at"), instants)
    return reduce_effects(active, keys=("tick_id",))


def active_disruption_counts(disruptions: DataFrame, instants: DataFrame) -> DataFrame:
    """Per instant and event_type as written: how many disruptions are in force."""
    active = join_instants_in_range(disruptions, F.col("starts_at"), F.col("ends_at"), instants)
    return active.groupBy("tick_id", "as_of", "event_type").agg(F.count(F.lit(1)).alias("active_events"))


def instant_grid(groups: DataFrame, instants: DataFrame) -> DataFrame:
    """Every (instant, group) pair: the output grid of a history report.

    Both sides are reduced to dimension size (the instants, and one row per
    warehouse or vehicle), and the product has exactly the report's rows.
    """
    return groups.crossJoin(instants.select("tick_id", "as_of"))


def _weather_and_depot(grid: DataFrame, fx: Effects) -> DataFrame:
    """Adds d (depot penalty) and m (weather multiplier) per (tick_id, pickup warehouse)."""
    one = F.lit(config.WEATHER_NEUTRAL).cast(config.MULTIPLIER_TYPE)
    g = grid.join(fx.depot, ["tick_id", "pickup_warehouse_id"], "left")
    g = g.join(fx.weather_local, ["tick_id", "pickup_warehouse_id"], "left")
    g = g.join(fx.weather_global, ["tick_id"], "left")
    m = F.greatest(one, F.coalesce("local_weather", one), F.coalesce("global_weather", one)).cast("decimal(18,2)")
    return g.withColumn("_d", F.coalesce("depot_prep_penalty_min", F.lit(0))).withColumn("_m", m).drop(
        "depot_prep_penalty_min", "local_weather", "global_weather"
    )


def _count_columns(sla: int | None):
    """Aggregates: trips, prep sum, travel sums per multiplier, SLA counts per (m, threshold)."""
    travel = {m: _travel_at(m) for m in MULTIPLIERS}
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("prep_min").cast("bigint").alias("_p")]
    aggs.append(F.array(*[F.sum(travel[m]).cast("bigint") for m in MULTIPLIERS]).alias("_c"))
    if sla is not None:
        ks = thresholds(sla)
        h = [F.count_if(F.col("prep_min") + travel[m] <= k) for m in MULTIPLIERS for k in ks]
        aggs.append(F.array(*h).alias("_h"))
    return aggs


def _h_at(m_idx: Column, k_idx: Column, n_k: int) -> Column:
    return F.element_at(F.col("_h"), m_idx * n_k + k_idx + 1)


def clock_terms(
    dispatched: DataFrame,
    disruptions: DataFrame,
    instants: DataFrame,
    keys: Sequence[str],
    sla_minutes: int | None = config.SLA_MINUTES,
) -> DataFrame:
    """Integer KPI terms per (instant, group) for groups with trips.

    `dispatched` holds the clock-independent trip columns (order_id,
    pickup_warehouse_id, dropoff_cell_id, vehicle_id, items, created_at,
    prep_min, base_travel_min); `keys` are its group columns and must
    include pickup_warehouse_id. Returns tick_id, as_of, keys, n (trips),
    prep (sum of total_prep_min), travel (sum of travel_min), met (trips
    within sla_minutes, if given), en_route (trips in progress) and pending
    (items of trips in progress).
    """
    keys = list(keys)
    fx = instant_effects(disruptions, instants)
    cols = dict.fromkeys([*keys, "pickup_warehouse_id", "dropoff_cell_id", "items", "created_at", "prep_min", "base_travel_min"])
    # Five branches below read the trips; store them once instead of re-running dispatch.
    trips = materialize(dispatched.select(*cols))
    n_k = len(thresholds(sla_minutes)) if sla_minutes is not None else 0
    ks = thresholds(sla_minutes) if sla_minutes is not None else []

    # Clock-independent sums per group, then the grid of instants x groups.
    sums = _count_columns(sla_minutes)
    base = trips.groupBy(*keys).agg(*sums)
    # Four branches read the grid; it is instants x groups in size, so store it once.
    grid = materialize(_weather_and_depot(instant_grid(base, instants), fx))
    m_idx = _index_of(F.col("_m"), MULTIPLIERS)
    wh_fx = grid.select("tick_id", "pickup_warehouse_id", "_d", "_m").distinct()

    # Closed cells: extra travel and SLA losses of the trips at those cells.
    route = fx.route.filter(F.col("route_penalty_min") > 0)
    cells = route.select("dropoff_cell_id").distinct()
    at_cells = trips.join(cells, "dropoff_cell_id", "left_semi")
    cell_sums = at_cells.groupBy(*keys, "dropoff_cell_id").agg(*sums)
    corr = route.join(cell_sums, "dropoff_cell_id").join(wh_fx, ["tick_id", "pickup_warehouse_id"])
    corr_aggs = [F.sum(F.col("_n") * F.col("route_penalty_min")).cast("bigint").alias("_route_add")]
    if sla_minutes is not None:
        cm_idx = _index_of(F.col("_m"), MULTIPLIERS)
        k_free = _index_of(F.lit(sla_minutes) - F.col("_d"), ks)
        k_closed = _index_of(F.lit(sla_minutes) - F.col("_d") - F.col("route_penalty_min"), ks)
        lost = _h_at(cm_idx, k_free, n_k) - _h_at(cm_idx, k_closed, n_k)
        corr_aggs.append(F.sum(lost).cast("bigint").alias("_sla_lost"))
    corr = corr.groupBy("tick_id", *keys).agg(*corr_aggs)

    # Trips under way. Earliest arrival: no penalty, no slowdown; latest:
    # every penalty and the strongest slowdown at once.
    earliest = add_minutes(F.col("created_at"), (F.col("prep_min") + F.col("base_travel_min")).cast("int"))
    worst = F.lit(max(DEPOT_VALUES) + max(ROUTE_VALUES)) + F.col("prep_min") + _travel_at(max(MULTIPLIERS))
    latest = add_minutes(F.col("created_at"), worst.cast("int"))
    tr = trips.withColumn("_lo", earliest).withColumn("_items", F.coalesce("items", F.lit(0)).cast("bigint"))

    # Surely under way at t: earliest arrival after t. Counted per hour of
    # the earliest arrival, then summed over later hours per instant.
    per_hour = tr.groupBy(*keys, hour_key(F.col("_lo")).alias("_hk")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum("_items").alias("_itm")
    )
    totals = per_hour.groupBy(*keys).agg(F.sum("_cnt").alias("_tc"), F.sum("_itm").alias("_ti"))
    probes = instant_keys(grid.select("tick_id", "as_of", *keys)).select("tick_id", *keys, "_hk")
    stacked = per_hour.select(*keys, "_hk", F.lit(0).alias("_q"), F.lit(None).cast("bigint").alias("tick_id"), "_cnt", "_itm").unionByName(
        probes.select(*keys, "_hk", F.lit(1).alias("_q"), "tick_id", F.lit(0).cast("bigint").alias("_cnt"), F.lit(0).cast("bigint").alias("_itm"))
    )
    upto = Window.partitionBy(*keys).orderBy("_hk", "_q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = stacked.withColumn("_cc", F.sum("_cnt").over(upto)).withColumn("_ci", F.sum("_itm").over(upto))
    later_hours = cum.filter(F.col("_q") == 1).join(totals, keys).select(
        "tick_id", *keys, (F.col("_tc") - F.col("_cc")).alias("_s_cnt"), (F.col("_ti") - F.col("_ci")).alias("_s_itm")
    )
    same_hour = (
        tr.withColumn("_hk", hour_key(F.col("_lo")))
        .join(instant_keys(instants.select("tick_id", "as_of")), "_hk")
        .filter(F.col("_lo") > F.col("as_of"))
        .groupBy("tick_id", *keys)
        .agg(F.count(F.lit(1)).alias("_h_cnt"), F.sum("_items").alias("_h_itm"))
    )

    # Possibly arrived: earliest <= t < latest; evaluate exactly.
    window = join_instants_in_range(tr, F.col("_lo"), latest, instants.select("tick_id", "as_of"), hi_inclusive=False)
    window = window.join(wh_fx, ["tick_id", "pickup_warehouse_id"], "left").join(
        route.select("tick_id", "dropoff_cell_id", "route_penalty_min"), ["tick_id", "dropoff_cell_id"], "left"
    )
    minutes = (
        F.col("prep_min")
        + F.col("_d")
        + F.ceil(F.col("base_travel_min") * F.col("_m")).cast("int")
        + F.coalesce("route_penalty_min", F.lit(0))
    )
    under_way = add_minutes(F.col("created_at"), minutes.cast("int")) > F.col("as_of")
    exact = window.groupBy("tick_id", *keys).agg(
        F.count_if(under_way).alias("_u_cnt"), F.sum(F.when(under_way, F.col("_items")).otherwise(0)).alias("_u_itm")
    )

    out = grid.join(corr, ["tick_id", *keys], "left")
    for part in (later_hours, same_hour, exact):
        out = out.join(part, ["tick_id", *keys], "left")
    z = F.lit(0)
    travel = F.element_at(F.col("_c"), m_idx + 1) + F.coalesce("_route_add", z)
    cols = [
        "tick_id",
        "as_of",
        *keys,
        F.col("_n").alias("n"),
        (F.col("_p") + F.col("_n") * F.col("_d")).cast("bigint").alias("prep"),
        travel.cast("bigint").alias("travel"),
    ]
    if sla_minutes is not None:
        met = _h_at(m_idx, _index_of(F.lit(sla_minutes) - F.col("_d"), ks), n_k) - F.coalesce("_sla_lost", z)
        cols.append(met.cast("bigint").alias("met"))
    cols.append((F.coalesce("_s_cnt", z) + F.coalesce("_h_cnt", z) + F.coalesce("_u_cnt", z)).cast("bigint").alias("en_route"))
    cols.append((F.coalesce("_s_itm", z) + F.coalesce("_h_itm", z) + F.coalesce("_u_itm", z)).cast("bigint").alias("pending"))
    return out.select(*cols)


def warehouse_kpis_at(terms: DataFrame, capacity: DataFrame) -> DataFrame:
    """Warehouse KPI rows per instant from clock_terms keyed by pickup warehouse."""
    t = terms.withColumnRenamed("pickup_warehouse_id", "warehouse_id").join(
        capacity.select("warehouse_id", "nominal_capacity"), "warehouse_id", "inner"
    )
    return t.select(
        "tick_id",
        "as_of",
        "warehouse_id",
        exact_mean(F.col("prep"), F.col("n"), 2).alias("prep_min_avg"),
        exact_mean(F.col("travel"), F.col("n"), 2).alias("route_min_avg"),
        exact_ratio(F.col("met"), F.col("n"), 4).alias("sla_rate"),
        F.col("pending").alias("pending_items"),
        "nominal_capacity",
        exact_ratio(F.col("pending"), F.col("nominal_capacity"), 4).alias("utilization"),
    )


def vehicle_kpis_at(terms: DataFrame) -> DataFrame:
    """Vehicle KPI rows per instant from clock_terms keyed by (vehicle, pickup warehouse)."""
    return terms.select(
        "tick_id",
        "as_of",
        "vehicle_id",
        F.col("pickup_warehouse_id").alias("warehouse_id"),
        exact_mean(F.col("travel"), F.col("n"), 2).alias("avg_route_min"),
        exact_mean(F.col("prep"), F.col("n"), 2).alias("avg_prep_min"),
        exact_ratio(F.col("en_route"), F.col("n"), 4).alias("share_en_route"),
    )


def clock_steps(spark, as_of, steps: int, step_minutes: int) -> DataFrame:
    """Instants as_of + k * step_minutes for k = 0..steps, keyed by tick_id = k."""
    from dropgrid.functions import as_of_literal

    k = spark.range(steps + 1).select(F.col("id").alias("tick_id"))
    return k.select("tick_id", add_minutes(as_of_literal(as_of), (F.col("tick_id") * step_minutes).cast("int")).alias("as_of"))
