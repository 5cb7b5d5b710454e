"""The plant dashboard: every stored dataset behind it and the headline figures on top."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import week_start
from ledgerline.plans import deliveries, plant
from ledgerline.sources.store import TableStore, source_key
from ledgerline.sources.tables import Tables

# Percent each headline figure should reach; the others have no target.
TARGETS = {"oee": plant.OEE_TARGET_PCT, "on_time_delivery": deliveries.ON_TIME_TARGET_PCT}


def weekly_on_time(work_orders: DataFrame) -> DataFrame:
    """Percent of deliveries on time per plant and promise week (Monday start)."""
    promised = deliveries.deliveries_of(work_orders).filter(F.col("promise_date").isNotNull())
    return (promised.groupBy("plant_id", week_start("promise_date").alias("promise_week"))
            .agg(F.count_if("on_time").alias("on_time_count"), F.count(F.lit(1)).alias("deliveries"))
            .withColumn("on_time_pct", F.col("on_time_count") / F.col("deliveries") * 100))


def headline_figures(production: DataFrame, issues: DataFrame, on_time_weeks: DataFrame) -> DataFrame:
    """One row per plant and figure: now, a week before, the change and whether it meets its target."""
    latest_first = Window.partitionBy("plant_id").orderBy(F.col("promise_week").desc())
    recent = on_time_weeks.withColumn("_n", F.row_number().over(latest_first)).filter("_n <= 2")
    on_time = recent.groupBy("plant_id").agg(F.max(F.when(F.col("_n") == 1, F.col("on_time_pct"))).alias("_now"),
                                             F.max(F.when(F.col("_n") == 2, F.col("on_time_pct"))).alias("_before"))
    plants = plant.kpi_deltas(production, issues).join(on_time, "plant_id", "left")
    now = F.coalesce("_now", F.lit(0.0))
    before = F.coalesce("_before", now)
    none = F.lit(None)
    figures = {
        "oee": (F.col("oee_current"), F.col("oee_previous"), F.col("oee_delta")),
        "daily_throughput": (F.col("throughput_current"), F.col("throughput_previous"), F.col("throughput_delta")),
        "active_issues": (F.col("open_issues"), none, none),
        "on_time_delivery": (now, before, now - before),
    }
    rows = [F.struct(F.lit(kpi).alias("kpi"), *[v.cast("double").alias(n) for n, v in zip(("current_value", "previous_value", "delta"), values)],
                     F.lit(TARGETS.get(kpi)).cast("double").alias("target")) for kpi, values in figures.items()]
    return plants.select("plant_id", F.inline(F.array(*rows))).withColumn("meets_target", F.col("current_value") >= F.col("target"))


def refresh(spark: SparkSession, source_dir: str, as_of: dt.date = plant.AS_OF) -> DataFrame:
    """Store every dataset of the dashboard as a new version and return the headline figures."""
    t = Tables(spark, source_dir)
    store = TableStore(spark, f"plant_dashboard/{source_key(source_dir)}")
    on_time_weeks = store.write(weekly_on_time(t.work_orders), "on_time_by_week")
    datasets = {
        "oee_trend": plant.oee_trend(t.production, as_of),
        "oee_breakdown": plant.oee_breakdown(t.production, as_of),
        "line_utilization": plant.line_utilization(t.production, as_of),
        "at_risk_deliveries": deliveries.at_risk_deliveries(deliveries.deliveries_of(t.work_orders), as_of),
        "open_issues": plant.open_issue_ageing(t.plant_issues, dt.datetime.combine(as_of, dt.time(23, 59, 59))),
    }
    for name, rows in datasets.items():
        store.write(rows, name)
    return store.write(headline_figures(t.production, t.plant_issues, on_time_weeks), "headline_figures")


def plant_dashboard_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh(spark, source_dir)
