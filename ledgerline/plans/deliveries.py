"""Delivery commitments, work orders and material readiness.

A work order document holds its material requirements and delivery commitments as lists;
``deliveries_of`` and ``materials_of`` give them one row each, with the work order's own fields:
- deliveries: wo_id, product_name, plant_id, promise_date, estimated_ship, on_time, risk_reason
- materials: affected_wo, material_name, qty_required, qty_on_hand, qty_short, expected_resolution, impact_severity
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import week_start
from ledgerline.operators.metrics import Dimension, Metric, MetricModel, Table
from ledgerline.sources.tables import Tables

ON_TIME_TARGET_PCT = 95.0
AVAILABLE = "Available"
AS_OF = dt.date(2026, 6, 30)


def deliveries_of(work_orders: DataFrame) -> DataFrame:
    """Every delivery commitment, repeated ones included."""
    return work_orders.select("wo_id", "product_name", "plant_id", F.inline("deliveries"))


def materials_of(work_orders: DataFrame) -> DataFrame:
    """Every distinct material requirement of every work order."""
    return work_orders.select(F.col("wo_id").alias("affected_wo"), F.inline(F.array_distinct("materials")))


def on_time_delivery(deliveries: DataFrame, by_week: bool = False, target: float = ON_TIME_TARGET_PCT) -> DataFrame:
    """On-time share of all commitments, overall or per promise week, against the target."""
    keys = [week_start("promise_date").alias("promise_week")] if by_week else []
    agg = (deliveries.groupBy(*keys) if keys else deliveries).agg(
        F.count_if(F.col("on_time")).alias("on_time_count"), F.count(F.lit(1)).alias("total_deliveries"))
    pct = F.round(F.try_divide(F.col("on_time_count").cast("double"), F.col("total_deliveries").cast("double")) * 100, 1)
    return agg.withColumn("otd_pct", pct).withColumn("target_pct", F.lit(target)).withColumn(
        "meets_target", F.col("otd_pct") >= F.lit(target))


def at_risk_deliveries(deliveries: DataFrame, as_of: dt.date) -> DataFrame:
    """Deliveries flagged not on time, with days until due (negative when overdue) and the reason."""
    return (deliveries.filter(F.col("on_time") == F.lit(False))
            .select("wo_id", "product_name", "plant_id", "promise_date",
                    F.datediff(F.col("promise_date"), F.lit(as_of)).alias("days_until_due"), "risk_reason")
            .orderBy("promise_date", "wo_id"))


def material_shortages(materials: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Short materials with the affected work order, and work orders whose material is not available,
    as one list tagged by kind."""
    short = materials.filter(F.col("qty_short") > 0).select(
        F.lit("material_short").alias("kind"), F.col("material_name").alias("item"),
        F.col("affected_wo").alias("wo_id"), "qty_short", "impact_severity", "expected_resolution")
    waiting = work_orders.filter(F.coalesce(F.col("material_status") != AVAILABLE, F.lit(True))).select(
        F.lit("work_order_waiting").alias("kind"), F.col("product_name").alias("item"), "wo_id",
        F.lit(None).cast("bigint").alias("qty_short"), F.col("material_status").alias("impact_severity"),
        F.col("due_date").alias("expected_resolution"))
    return short.unionByName(waiting)


def material_availability_by_line(work_orders: DataFrame, lines: tuple[str, ...] | None = None,
                                  due_from: dt.date | None = None, due_to: dt.date | None = None) -> DataFrame:
    """Share of work orders with their material available, per line; optionally only those due in a span."""
    rows = work_orders.filter(F.col("production_line").isin(*lines)) if lines else work_orders
    if due_from:
        rows = rows.filter(F.col("due_date") >= F.lit(due_from))
    if due_to:
        rows = rows.filter(F.col("due_date") <= F.lit(due_to))
    return (rows.groupBy("production_line")
            .agg(F.count(F.lit(1)).alias("work_orders"),
                 F.count_if(F.col("material_status") == AVAILABLE).alias("available"))
            .withColumn("available_pct", F.round(F.col("available") / F.col("work_orders") * 100, 1)))


def material_readiness(work_orders: DataFrame, materials: DataFrame, date: dt.date,
                       lines: tuple[str, ...] | None = None) -> DataFrame:
    """Work orders due in [date - 2, date + 5] on the chosen lines and how many lack material, with
    plant-wide material availability (share of materials with no shortage) and shortage count.
    The material figures ignore both filters. One row."""
    due = work_orders.filter(F.col("due_date").between(F.lit(date - dt.timedelta(days=2)),
                                                       F.lit(date + dt.timedelta(days=5))))
    if lines:
        due = due.filter(F.col("production_line").isin(*lines))
    orders = due.agg(F.count(F.lit(1)).alias("orders_due"),
                     F.count_if(F.coalesce(F.col("material_status") != AVAILABLE, F.lit(True)))
                     .alias("orders_lacking_material"))
    mats = materials.agg(
        F.coalesce(F.round(F.avg((F.col("qty_short") <= 0).cast("double")) * 100, 1), F.lit(0.0))
        .alias("materials_available_pct"),
        F.count_if(F.col("qty_short") > 0).alias("shortages"))
    return orders.crossJoin(mats)


def work_order_model() -> MetricModel:
    return MetricModel(
        name="work_orders",
        tables=[Table("work_orders", ("wo_id",), "one row per work order")],
        dimensions=[Dimension("production_line", "work_orders", "work_orders.production_line"),
                    Dimension("status", "work_orders", "work_orders.status"),
                    Dimension("due_date", "work_orders", "work_orders.due_date"),
                    Dimension("plant_id", "work_orders", "work_orders.plant_id")],
        metrics=[Metric("order_count", "work_orders", "count(1)", fill=0, cast="bigint"),
                 Metric("total_quantity", "work_orders", "sum(work_orders.quantity)", cast="bigint"),
                 Metric("at_risk_count", "work_orders",
                        "count_if(coalesce(work_orders.material_status <> 'Available', true))", fill=0,
                        cast="bigint")],
    )


def work_order_metrics(work_orders: DataFrame, dimensions=("production_line", "status", "due_date")) -> DataFrame:
    return work_order_model().bind({"work_orders": work_orders}).query(
        list(dimensions), ["order_count", "total_quantity", "at_risk_count"])


def delivery_risk_causes(work_orders: DataFrame) -> DataFrame:
    """Late deliveries with their work order's material shortages, and whether those are resolved
    by the promised date. Shortages are summed inside each work order's row, so nothing fans out."""
    short = F.filter(F.array_distinct("materials"), lambda m: m["qty_short"] > 0)
    late = F.filter(F.array_distinct("deliveries"), lambda d: d["on_time"] == F.lit(False))
    undated = F.exists("_short", lambda m: m["expected_resolution"].isNull())
    orders = work_orders.select("wo_id", "plant_id", "production_line", "material_status", short.alias("_short"), late.alias("_late")).select(
        "wo_id", "plant_id", "production_line", "material_status", F.size("_short").cast("bigint").alias("short_materials"),
        F.aggregate("_short", F.lit(0).cast("bigint"), lambda acc, m: acc + m["qty_short"]).alias("total_qty_short"),
        F.when(~undated, F.array_max(F.col("_short.expected_resolution"))).alias("last_resolution"), F.inline("_late"))
    return orders.select(
        "wo_id", "plant_id", "promise_date", "estimated_ship", "risk_reason",
        F.datediff("estimated_ship", "promise_date").alias("days_late"), "production_line", "material_status",
        "short_materials", "total_qty_short", "last_resolution",
        (F.col("last_resolution") <= F.col("promise_date")).alias("covered_in_time")).orderBy("promise_date", "wo_id")


def on_time_delivery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overall share (null week) and the share per promise week."""
    deliveries = deliveries_of(Tables(spark, source_dir).work_orders)
    overall = on_time_delivery(deliveries).withColumn("promise_week", F.lit(None).cast("date"))
    return overall.unionByName(on_time_delivery(deliveries, by_week=True))


def at_risk_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return at_risk_deliveries(deliveries_of(Tables(spark, source_dir).work_orders), AS_OF)


def delivery_risk_causes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_risk_causes(Tables(spark, source_dir).work_orders)


def material_shortages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work_orders = Tables(spark, source_dir).work_orders
    return material_shortages(materials_of(work_orders), work_orders)


def material_availability_by_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return material_availability_by_line(Tables(spark, source_dir).work_orders)


def material_readiness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work_orders = Tables(spark, source_dir).work_orders
    return material_readiness(work_orders, materials_of(work_orders), AS_OF)


def work_order_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return work_order_metrics(Tables(spark, source_dir).work_orders)
