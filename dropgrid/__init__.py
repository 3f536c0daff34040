"""Last-mile delivery analytics on Spark.

Given tables of orders, warehouses, vehicles, grid cells and disruptions,
the library assigns orders to vehicles, estimates delivery times under the
disruptions in force at an instant, reports SLA and capacity KPIs, forecasts
per-minute demand and checks data quality. Every operator is a
DataFrame-to-DataFrame function built from Spark's own functions.
"""

from dropgrid.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
