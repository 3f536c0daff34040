"""What disruptions really cost, measured from recorded deliveries.

Recorded delivery times are fitted by least squares to the model's own form: a
constant, a time per undisturbed minute of travel, and one value for each
disruption type and severity. Spark reduces the trips to sums for each
combination of effects, at most 64 rows; the small system of equations that
follows is solved exactly, so huge sums lose nothing.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid import config
from dropgrid.operators.fleet import MINUTE
from dropgrid.operators.quotes import effect_pieces, effect_then
from dropgrid.operators.trips import DISPATCH_COLUMNS, dispatched_trips

SEVERITIES = ("low", "medium", "high")
#: What the delivery model assumes, by type and severity.
ASSUMED = {
    config.DEPOT_DOWN: config.DEPOT_PENALTY_MIN,
    config.ROUTE_CLOSED: config.ROUTE_PENALTY_MIN,
    config.WEATHER_SLOWDOWN: {name: value - config.WEATHER_NEUTRAL for name, value in config.WEATHER_MULTIPLIER.items()},
}
COSTS = "event_type string, severity string, trips long, assumed decimal(18,2), measured double"


def with_severities(trips: DataFrame, disruptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Adds a column per disruption type: the highest severity in force at created_at, 1 to 3, or 0."""
    level = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity")).cast("int")
    events = disruptions.withColumns({"level": level, "pickup_warehouse_id": F.col("affected_warehouse_id")})
    of_type = lambda name: events.filter(F.col("event_type") == name)
    at_warehouse = F.col("pickup_warehouse_id").isNotNull()
    closures = of_type(config.ROUTE_CLOSED).withColumn("dropoff_cell_id", F.explode(F.array_distinct("affected_cells")))
    for name, part, keys in (
        (config.DEPOT_DOWN, of_type(config.DEPOT_DOWN).filter(at_warehouse), ["pickup_warehouse_id"]),
        (config.ROUTE_CLOSED, closures, ["dropoff_cell_id"]),
        ("here", of_type(config.WEATHER_SLOWDOWN).filter(at_warehouse), ["pickup_warehouse_id"]),
        ("everywhere", of_type(config.WEATHER_SLOWDOWN).filter(~at_warehouse), []),
    ):
        pieces = effect_pieces(part, keys, "level", (1, 2, 3)).withColumnRenamed("level", name)
        trips = effect_then(trips, pieces, keys, name, F.lit(0), times=orders)
    return trips.withColumn(config.WEATHER_SLOWDOWN, F.greatest("here", "everywhere")).drop("here", "everywhere")


def solved(a: list[list[Fraction]], b: list[Fraction]) -> list[Fraction]:
    """A solution of the normal equations `a` x = `b`; an unknown that they leave open is 0."""
    rows = [[*row, value] for row, value in zip(a, b)]
    for k, pivot in enumerate(rows):
        if pivot[k]:
            pivot[:] = [value / pivot[k] for value in pivot]
            for row in rows:
                if row is not pivot and row[k]:
                    row[:] = [value - row[k] * p for value, p in zip(row, pivot)]
    return [row[-1] if row[k] else Fraction(0) for k, row in enumerate(rows)]


def calibrate_penalties(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, vehicles: DataFrame, disruptions: DataFrame) -> DataFrame:
    """One row per disruption type and severity: trips with that effect, the assumed and the measured cost.

    Outages and closures cost minutes, weather a share of the undisturbed travel
    time. The squares of the nine values count as errors too, which keeps rare
    effects near 0. An effect without trips has no measured value. `disruptions`
    are distinct and in the canonical layout.
    """
    trips = dispatched_trips(orders, warehouses, grid, vehicles, columns=[*DISPATCH_COLUMNS, "delivered_at"]).filter("delivered_at IS NOT NULL")
    way = F.col("base_travel_min").cast("decimal(20,0)")
    took = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("delivered_at")).cast("decimal(20,0)")
    sums = with_severities(trips, disruptions, orders).groupBy(*ASSUMED).agg(
        F.count("*").alias("n"), F.sum(way).alias("way"), F.sum(way * way).alias("way2"), F.sum(took).alias("took"), F.sum(way * took).alias("way_took")
    )
    effects = [(name, severity) for name in ASSUMED for severity in SEVERITIES]
    size = len(effects) + 2
    a = [[Fraction(int(i == j < len(effects))) for j in range(size)] for i in range(size)]
    b, count = [Fraction(0)] * size, dict.fromkeys(effects, 0)
    for r in sums.collect():
        # Each unknown of these trips, and whether it is taken times the travel time.
        present = [(size - 2, False), (size - 1, True)]
        for name in ASSUMED:
            if r[name]:
                effect = name, SEVERITIES[r[name] - 1]
                count[effect] += r.n
                present.append((effects.index(effect), name == config.WEATHER_SLOWDOWN))
        for i, i_way in present:
            b[i] += Fraction(int(r.way_took if i_way else r.took), MINUTE)
            for j, j_way in present:
                a[i][j] += int((r.n, r.way, r.way2)[i_way + j_way])
    rows = [(*e, count[e], Decimal(ASSUMED[e[0]][e[1]]), float(x) if count[e] else None) for e, x in zip(effects, solved(a, b))]
    return orders.sparkSession.createDataFrame(rows, COSTS)
