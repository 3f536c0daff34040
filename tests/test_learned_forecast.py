"""The learned forecast must beat simple baselines on held-out ticks."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from dropgrid import jobs
from dropgrid.plans import forecast_history as FH
from dropgrid.plans import learned_forecast as LF
from dropgrid.sources.tables import load_tables

CUT = "2024-12-29 00:00:00"
END = "2025-01-01 00:00:00"


def test_held_out_error_beats_baselines(spark, sf001):
    t = load_tables(spark, sf001)
    model = LF.fit(t.warehouses, t.delivery_orders, t.clock_ticks, CUT)
    ts = F.col("as_of")
    held = t.clock_ticks.filter(
        (F.col("label") == "hourly") & (ts >= F.lit(CUT).cast("timestamp_ntz")) & (ts < F.lit(END).cast("timestamp_ntz"))
    )
    pred = LF.forecast(model, t.warehouses, t.delivery_orders, held)
    blend = FH.forecast_at(t.warehouses, t.delivery_orders, held).select(
        "tick_id", "warehouse_id", "ts", F.col("forecast_orders_per_min").alias("blend")
    )
    past = t.delivery_orders.filter(F.col("created_at") < F.lit(CUT).cast("timestamp_ntz"))
    train_mean = LF.feature_rows(t.warehouses, past, past, LF.training_ticks(t.clock_ticks, CUT)).select(F.avg("orders")).first()[0]
    err = pred.join(blend, ["tick_id", "warehouse_id", "ts"]).select(
        F.avg(F.pow(F.col("forecast_orders_per_min") - F.col("orders"), 2)).alias("model"),
        F.avg(F.pow(F.lit(train_mean) - F.col("orders"), 2)).alias("mean"),
        F.avg(F.pow(F.col("blend") - F.col("orders"), 2)).alias("blend"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n == held.count() * t.warehouses.count() * 60
    assert err.model < err.mean
    assert err.model < err.blend


def test_job_forecasts_every_warehouse_hour(spark, sf001):
    df = jobs.learned_demand_forecast(spark, sf001)
    assert df.count() == load_tables(spark, sf001).warehouses.count() * 60
    assert df.filter((F.col("forecast_orders_per_min") < 0) | F.col("forecast_orders_per_min").isNull()).count() == 0


def test_minutes_alike_are_one_stored_example(spark, sf0001, monkeypatch):
    fitted = []
    monkeypatch.setattr(LF, "demand_model", lambda: SimpleNamespace(fit=fitted.append))
    t = load_tables(spark, sf0001)
    ticks = t.clock_ticks.filter(F.col("as_of") < F.lit("2024-12-06 00:00:00").cast("timestamp_ntz"))
    LF.fit(t.warehouses, t.delivery_orders, ticks, CUT)
    minutes = LF.training_ticks(ticks, CUT).count() * t.warehouses.count() * 60
    assert fitted[0].count() < minutes / 20 and fitted[0].agg(F.sum("minutes")).first()[0] == minutes
