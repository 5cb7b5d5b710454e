"""Sales order documents: fulfillment scorecard, backorders with the issues noted on them, metrics
by region and a searchable corpus of order notes.

An order holds its lines, shipments and notes as lists. Elements repeated identically within a
list count once. Figures of one order are taken from its own lists inside the row, so lines,
shipments and notes never multiply each other and nothing is shuffled before the aggregate.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.metrics import BoundModel, MetricModel, MetricRequest, answered
from ledgerline.operators.search import SearchRequest, filtered_search
from ledgerline.sources.store import TableStore, source_key
from ledgerline.sources.tables import Tables

BACKORDERED = "backordered"
PROBLEM_NOTES = ("issue", "escalation")
NOTE_ID = ("order_id", "note_number")
# Label of each attribute in a note's search text, in order.
NOTE_LABELS = {"Order": "order_id", "Customer": "customer_name", "Region": "region", "Status": "status",
               "Priority": "priority", "Note Type": "note_type", "Content": "note_content"}

NOTE_REQUESTS = (
    SearchRequest("shipping delays", limit=3),
    SearchRequest("packaging quality", filters={"note_type": "feedback"}, limit=10),
    SearchRequest("overdue order", filters={"note_type": "escalation"}, limit=10),
)


def total(items: Column, field: str, as_type: str) -> Column:
    """Sum of one field over a list of structs, nulls skipped; 0 for an empty list."""
    return F.aggregate(items, F.lit(0).cast(as_type),
                       lambda acc, x: (acc + F.coalesce(x[field], F.lit(0))).cast(as_type))


def filled(items: Column, field: str) -> Column:
    """How many elements have a value in the field."""
    return F.size(F.filter(items, lambda x: x[field].isNotNull())).cast("bigint")


def fulfillment_scorecard(orders: DataFrame) -> DataFrame:
    """Shipments by warehouse, carrier and order priority, ranked by on-time rate within each."""
    shipments = orders.select("priority", F.explode(F.array_distinct("shipments")).alias("s")).select("priority", "s.*")
    grouped = shipments.withColumn("_by", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("warehouse", "carrier", "priority")])))
    card = grouped.groupBy("_by.dimension", "_by.value").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if("on_time").alias("on_time_count"),
        F.avg("days_to_ship").alias("avg_days_to_ship"),
        F.avg(F.col("shipping_cost").cast("double")).alias("avg_shipping_cost"),
        F.sum("shipping_cost").alias("total_shipping_cost"))
    rate = F.col("on_time_count") / F.col("shipments") * 100
    by_rate = Window.partitionBy("dimension").orderBy(F.col("on_time_pct").desc())
    return (card.withColumn("on_time_pct", rate).withColumn("on_time_rank", F.rank().over(by_rate).cast("bigint"))
            .select("dimension", "value", "shipments", "on_time_count", "on_time_pct", "avg_days_to_ship",
                    "avg_shipping_cost", "total_shipping_cost", "on_time_rank"))


def backorder_issue_digest(orders: DataFrame) -> DataFrame:
    """Backordered orders with their value, note counts and latest problem note, most valuable first."""
    notes = F.array_distinct("notes")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(notes, lambda n: n["note_type"] == kind)).cast("bigint")

    problems = F.filter(notes, lambda n: n["note_type"].isin(*PROBLEM_NOTES))
    latest = F.array_max(F.transform(problems, lambda n: F.struct(n["note_number"].alias("n"), n["note_content"].alias("text"))))
    return (orders.filter(F.col("status") == BACKORDERED)
            .select("order_id", "customer_name", "region", "priority", "order_date",
                    total(F.array_distinct("lines"), "total_amount", "decimal(22,2)").alias("order_value"),
                    count_of("issue").alias("issue_notes"), count_of("escalation").alias("escalation_notes"),
                    count_of("resolution").alias("resolution_notes"), latest["text"].alias("latest_problem"))
            .orderBy(F.col("order_value").desc(), "order_id"))


def region_metrics(orders: DataFrame) -> DataFrame:
    """Order, line and shipment metrics per region, each counted at its own grain."""
    lines, shipments = F.array_distinct("lines"), F.array_distinct("shipments")
    per_order = orders.select("region", lines.alias("l"), shipments.alias("s")).select(
        "region",
        F.when(filled(F.col("l"), "total_amount") > 0, total(F.col("l"), "total_amount", "decimal(22,2)")).alias("revenue"),
        F.when(filled(F.col("l"), "quantity") > 0, total(F.col("l"), "quantity", "bigint")).alias("quantity"),
        total(F.col("l"), "unit_price", "decimal(20,2)").alias("price"), filled(F.col("l"), "unit_price").alias("prices"),
        total(F.col("l"), "discount_pct", "decimal(20,2)").alias("discount"), filled(F.col("l"), "discount_pct").alias("discounts"),
        F.size("s").cast("bigint").alias("shipments"),
        F.size(F.filter("s", lambda x: x["on_time"])).cast("bigint").alias("on_time"),
        total(F.col("s"), "days_to_ship", "bigint").alias("days"), filled(F.col("s"), "days_to_ship").alias("days_known"),
        total(F.col("s"), "shipping_cost", "decimal(20,2)").alias("cost"), filled(F.col("s"), "shipping_cost").alias("costs"))

    def mean(amount: str, count: str) -> Column:
        return F.try_divide(F.sum(amount).cast("double"), F.sum(count).cast("double"))

    return per_order.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"), F.sum("quantity").alias("total_quantity"),
        mean("price", "prices").alias("avg_unit_price"), mean("discount", "discounts").alias("avg_discount"),
        F.sum("shipments").alias("total_fulfillments"), F.sum("on_time").alias("on_time_count"),
        mean("days", "days_known").alias("avg_days_to_ship"), mean("cost", "costs").alias("avg_shipping_cost"),
        F.when(F.sum("costs") > 0, F.sum("cost")).cast("decimal(20,2)").alias("total_shipping_cost"))


SALES_MODEL = Path(__file__).parent / "models" / "sales_orders.yaml"
METRIC_REQUESTS = (
    MetricRequest(("warehouse",), ("on_time_count", "total_fulfillments")),
    MetricRequest(("carrier",), ("avg_shipping_cost", "avg_days_to_ship")),
    MetricRequest(("category", "channel"), ("total_revenue",)),
    MetricRequest(("priority",), ("total_orders", "total_revenue", "total_shipping_cost"), "orders.region = 'West'"),
    MetricRequest(("warehouse",), ("total_revenue",)),  # refused: lines have no warehouse
)


def sales_model(orders: DataFrame) -> BoundModel:
    """The governed metrics of the sales orders, with those of their lines and shipments."""
    return MetricModel.from_yaml(SALES_MODEL.read_text()).bind({"orders": orders})


def order_notes(orders: DataFrame) -> DataFrame:
    """One searchable row per order note: its order's attributes and all of them as one labelled text."""
    notes = orders.select("order_id", "customer_name", "region", "status", "priority",
                          F.explode(F.array_distinct("notes")).alias("n")).select("*", "n.*").drop("n")
    labelled = [F.concat(F.lit(f"{label}: "), F.coalesce(F.col(c).cast("string"), F.lit("")))
                for label, c in NOTE_LABELS.items()]
    return notes.withColumn("combined_text", F.concat_ws(" | ", *labelled))


def order_note_search(notes: DataFrame, requests: tuple[SearchRequest, ...] = NOTE_REQUESTS) -> DataFrame:
    """The best notes for each request (numbered from 1), among those that pass its filters."""
    return filtered_search(notes, requests, NOTE_ID, "combined_text", columns=("note_type", "combined_text"))


def load_counts(orders: DataFrame) -> DataFrame:
    """One row: how many orders, lines, shipments and notes the order documents hold."""
    counts = [F.coalesce(F.sum(F.size(F.array_distinct(c))), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "shipments", "notes")]
    return orders.agg(F.count(F.lit(1)).alias("orders"), *counts)


def fulfillment_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fulfillment_scorecard(Tables(spark, source_dir).sales_orders)


def backorder_issue_digest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return backorder_issue_digest(Tables(spark, source_dir).sales_orders)


def order_note_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_note_search(order_notes(Tables(spark, source_dir).sales_orders))


def supply_chain_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store load counts, notes corpus, scorecard and region metrics as new versions; return the metrics."""
    orders = Tables(spark, source_dir).sales_orders
    store = TableStore(spark, f"sales/{source_key(source_dir)}")
    store.write(load_counts(orders), "load_counts")
    store.write(order_notes(orders), "order_notes")
    store.write(fulfillment_scorecard(orders), "fulfillment_scorecard")
    return store.write(region_metrics(orders), "region_metrics")


def metric_model_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer the standing metric requests; store the model's definitions, the answers and the refused requests."""
    model = sales_model(Tables(spark, source_dir).sales_orders)
    store = TableStore(spark, f"sales/{source_key(source_dir)}")
    store.write(model.model.describe(spark), "metric_definitions")
    answers, refused = answered(model, METRIC_REQUESTS)
    store.write(refused, "refused_requests")
    return store.write(answers, "metric_answers")
