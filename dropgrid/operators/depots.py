"""Where further depots would shorten the way to the customers most.

Orders are added up by cell first. A new depot saves distance only for cells that
it is nearer to than any depot so far, so each cell credits the positions
within its present distance with what they would save. Choosing a depot changes
the distance of the cells around it, and only their credits are worked out anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid.operators.staging import distinct_orders, stage_warehouses
from dropgrid.session import materialize

ADDED = "step int, cell_id long, x int, y int, saved_km long, total_km long"


def demand_by_cell(orders: DataFrame, grid: DataFrame, warehouses: DataFrame) -> DataFrame:
    """(x, y, orders, km) of each drop-off cell; km is the distance to the nearest warehouse."""
    counts = distinct_orders(orders, ["dropoff_cell_id"]).groupBy(F.col("dropoff_cell_id").alias("cell_id")).agg(F.count("*").alias("orders"))
    depots = stage_warehouses(warehouses).agg(F.array_agg(F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"))).alias("depots"))
    away = lambda depot: F.abs(depot["x"] - F.col("x")) + F.abs(depot["y"] - F.col("y"))
    cells = counts.join(grid.select("cell_id", "x", "y"), "cell_id").join(F.broadcast(depots), how="cross")
    return cells.select("x", "y", "orders", F.array_min(F.transform("depots", away)).cast("long").alias("km"))


def savings(cells: DataFrame, distance: str, bounds: DataFrame) -> DataFrame:
    """(x, y, saved): what a depot at each position near `cells` would save them, given their present `distance`."""
    reach = F.col(distance) - 1
    edge = lambda name: bounds.select(name).scalar()
    across = cells.filter(reach >= 0).withColumn(
        "to_x", F.explode(F.sequence(F.greatest(F.col("x") - reach, edge("left")), F.least(F.col("x") + reach, edge("right"))))
    )
    rest = reach - F.abs(F.col("to_x") - F.col("x"))
    low, high = F.greatest(F.col("y") - rest, edge("low")), F.least(F.col("y") + rest, edge("high"))
    around = across.filter(low <= high).withColumn("to_y", F.explode(F.sequence(low, high)))
    km = F.abs(F.col("to_x") - F.col("x")) + F.abs(F.col("to_y") - F.col("y"))
    return around.groupBy(F.col("to_x").alias("x"), F.col("to_y").alias("y")).agg(F.sum(F.col("orders") * (F.col(distance) - km)).alias("saved"))


def place_depots(orders: DataFrame, warehouses: DataFrame, grid: DataFrame, depots: int = 10) -> DataFrame:
    """Up to `depots` further depots, each at the cell that lowers the total distance most given those before it.

    Ties go to the smaller cell_id. Returns step, cell_id, x, y, saved_km and
    the total_km that is left, one row a depot; fewer when nothing more is saved.
    """
    places = materialize(grid.select("cell_id", F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y")))
    bounds = places.agg(F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("low"), F.max("y").alias("high"))
    bounds = materialize(bounds)
    cells = materialize(demand_by_cell(orders, places, warehouses))
    total = cells.agg(F.sum(F.col("orders") * F.col("km"))).first()[0]
    # Positions without a cell cannot take a depot.
    saved = materialize(savings(cells, "km", bounds).join(places, ["x", "y"]))
    added = []
    for step in range(1, depots + 1):
        best = saved.filter("saved > 0").orderBy(F.desc("saved"), "cell_id").first()
        if best is None:
            break
        total -= best.saved
        added.append((step, best.cell_id, best.x, best.y, best.saved, total))
        now = F.least("km", F.abs(F.col("x") - best.x) + F.abs(F.col("y") - best.y))
        cells = materialize(cells.withColumn("before", F.col("km")).withColumn("km", now))
        nearer = cells.filter("km < before")
        lost = savings(nearer, "before", bounds).withColumn("saved", -F.col("saved")).unionByName(savings(nearer, "km", bounds))
        saved = materialize(
            saved.unionByName(lost.join(places, ["x", "y"])).groupBy("cell_id", "x", "y").agg(F.sum("saved").alias("saved"))
        )
        cells = cells.drop("before")
    return orders.sparkSession.createDataFrame(added, ADDED)
