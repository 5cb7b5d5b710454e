"""Supply-chain metrics over the shared order tables (orders, lineitem, customer, nation, region, part).

Lines are pre-aggregated per order before the join to orders, so the largest join carries one
row per order rather than one per line; regions come from small dimension tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.metrics import Dimension, Metric, MetricModel, MetricRequest, Relationship, Table, answered
from ledgerline.operators.relational import broadcast_if_small, top_n_per_group, union_all
from ledgerline.plans.sales import sales_model
from ledgerline.sources.tables import Tables


ON_TIME_DAYS = 30  # a shipment is on time if it leaves within this many days of the order


def supply_chain_model() -> MetricModel:
    """The governed supply-chain model over the shared order tables: lines roll up to orders,
    orders to customers, customers to nations and nations to regions."""
    return MetricModel(
        name="supply_chain",
        tables=[Table("lineitem", (), "one row per order line"), Table("orders", ("o_orderkey",)),
                Table("customer", ("c_custkey",)), Table("nation", ("n_nationkey",)),
                Table("region", ("r_regionkey",)), Table("part", ("p_partkey",))],
        relationships=[Relationship("lineitem", "orders", (("l_orderkey", "o_orderkey"),)),
                       Relationship("lineitem", "part", (("l_partkey", "p_partkey"),)),
                       Relationship("orders", "customer", (("o_custkey", "c_custkey"),)),
                       Relationship("customer", "nation", (("c_nationkey", "n_nationkey"),)),
                       Relationship("nation", "region", (("n_regionkey", "r_regionkey"),))],
        dimensions=[
            Dimension("region", "region", "region.r_name"), Dimension("nation", "nation", "nation.n_name"),
            Dimension("customer", "customer", "customer.c_name"),
            Dimension("segment", "customer", "customer.c_mktsegment"),
            Dimension("order_month", "orders", "trunc(to_date(orders.o_orderdate), 'month')"),
            Dimension("order_priority", "orders", "orders.o_orderpriority"),
            Dimension("order_status", "orders", "orders.o_orderstatus"),
            Dimension("category", "part", "split(part.p_type, ' ')[0]"), Dimension("brand", "part", "part.p_brand"),
            Dimension("return_flag", "lineitem", "lineitem.l_returnflag"),
            Dimension("line_status", "lineitem", "lineitem.l_linestatus"),
            Dimension("supplier", "lineitem", "lineitem.l_suppkey"),
            Dimension("ship_month", "lineitem", "trunc(to_date(lineitem.l_shipdate), 'month')"),
        ],
        metrics=[
            Metric("revenue", "lineitem", "sum(lineitem.l_extendedprice * (1 - lineitem.l_discount))"),
            Metric("distinct_orders", "orders", "count(distinct orders.o_orderkey)", fill=0, cast="bigint"),
            Metric("total_quantity", "lineitem", "sum(lineitem.l_quantity)"),
            Metric("avg_unit_price", "lineitem", "avg(try_divide(lineitem.l_extendedprice, lineitem.l_quantity))"),
            Metric("avg_discount", "lineitem", "avg(lineitem.l_discount)"),
            Metric("avg_days_to_ship", "lineitem",
                   "avg(datediff(to_date(lineitem.l_shipdate), to_date(orders.o_orderdate)))", needs=("orders",)),
            Metric("shipment_count", "lineitem", "count(lineitem.l_shipdate)", fill=0, cast="bigint"),
            Metric("on_time_share", "lineitem",
                   f"avg(if(datediff(to_date(lineitem.l_shipdate), to_date(orders.o_orderdate)) <= {ON_TIME_DAYS}, 1.0D, "
                   "if(lineitem.l_shipdate is null, null, 0.0D)))", needs=("orders",)),
            Metric("line_count", "lineitem", "count(1)", fill=0, cast="bigint"),
            Metric("order_value", "orders", "sum(orders.o_totalprice)"),
        ],
    )


def net_revenue(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Every line with its part and net revenue after discount (a fraction)."""
    p = broadcast_if_small(part.select("p_partkey", "p_name", "p_type"))
    out = lineitem.join(p, lineitem["l_partkey"] == p["p_partkey"], "left")
    return out.select("l_orderkey", "l_linenumber", "l_partkey", "p_name", "p_type", "l_quantity",
                      "l_extendedprice", "l_discount",
                      (F.col("l_extendedprice") * (1 - F.coalesce("l_discount", F.lit(0.0)))).alias("net_revenue"))


def order_regions(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    geo = broadcast_if_small(nation.join(F.broadcast(region), nation["n_regionkey"] == region["r_regionkey"])
                             .select("n_nationkey", "n_name", "r_name"))
    cust = customer.select("c_custkey", "c_nationkey", "c_name").join(
        geo, F.col("c_nationkey") == geo["n_nationkey"])
    return orders.join(cust, orders["o_custkey"] == cust["c_custkey"])


def per_order_lines(lineitem: DataFrame) -> DataFrame:
    """Line sums per order; days to ship are rebuilt later from the sum of ship days."""
    ship_day = F.unix_date(F.to_date("l_shipdate"))
    return lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("_revenue"),
        F.sum("l_quantity").alias("_qty"),
        F.sum("l_discount").alias("_disc_sum"), F.count("l_discount").alias("_disc_n"),
        F.sum(ship_day).alias("_ship_sum"), F.count(ship_day).alias("_ship_n"))


def supply_chain_metrics(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, nation: DataFrame,
                         region: DataFrame) -> DataFrame:
    lines = per_order_lines(lineitem)
    o = order_regions(orders, customer, nation, region)
    j = lines.join(o, lines["l_orderkey"] == o["o_orderkey"])
    order_day = F.unix_date(F.to_date("o_orderdate"))
    days_sum = F.col("_ship_sum") - F.col("_ship_n") * order_day
    days_n = F.when(order_day.isNotNull(), F.col("_ship_n")).otherwise(F.lit(0))
    agg = j.groupBy("r_name", F.trunc(F.to_date("o_orderdate"), "month").alias("order_month")).agg(
        F.sum("_revenue").alias("revenue"), F.count_distinct("o_orderkey").alias("distinct_orders"),
        F.sum("_qty").alias("total_quantity"),
        F.try_divide(F.sum("_disc_sum"), F.sum("_disc_n")).alias("avg_discount"),
        F.try_divide(F.sum(days_sum).cast("double"), F.sum(days_n).cast("double")).alias("avg_days_to_ship"),
        F.sum("_lines").cast("bigint").alias("line_count"))
    return agg


# Standing analyst questions: (question, dimensions, metric, filter before aggregation).
QUESTIONS = (
    ("revenue_by_region", ("region",), "revenue", None),
    ("revenue_by_month", ("order_month",), "revenue", None),
    ("revenue_by_category_and_channel", ("category", "order_priority"), "revenue", None),
    ("days_to_ship_by_priority", ("order_priority",), "avg_days_to_ship", None),
    ("orders_by_channel", ("order_priority",), "distinct_orders", None),
    ("backorders", (), "distinct_orders", "orders.o_orderstatus IN ('O', 'P')"),
    ("revenue_by_segment", ("segment",), "revenue", None),
)
TOP = 5  # customers and suppliers listed


def supply_chain_questions(orders: DataFrame, lineitem: DataFrame, customer: DataFrame, nation: DataFrame,
                           region: DataFrame, part: DataFrame) -> DataFrame:
    """The standing analyst questions answered through the supply-chain metric model, as one long
    table: question, answer key (the dimension values), metric, value. Category is the part
    type's first word, channel the order priority, a backorder an order still open or partly
    shipped; the top five customers by revenue and the five suppliers with the highest on-time
    share (ties: fewest days to ship) close the list."""
    model = supply_chain_model().bind({"orders": orders, "lineitem": lineitem, "customer": customer,
                                       "nation": nation, "region": region, "part": part})

    def answer(question: str, key: Column, *metrics: str) -> Column:
        return F.array(*[F.struct(F.lit(question).alias("question"), key.alias("answer_key"), F.lit(m).alias("metric"),
                                  F.col(m).cast("double").alias("value")) for m in metrics])

    def joined_key(dims: Sequence[str]) -> Column:
        return F.concat_ws(" / ", *[F.col(d).cast("string") for d in dims]) if dims else F.lit("all")

    # Counts of distinct orders and filtered questions are asked one by one, all others in one pass over the order lines.
    single = [q for q in QUESTIONS if q[2] == "distinct_orders" or q[3]]
    parts = [model.query(list(dims), [metric], where=where, where_tables=("orders",) if where else ())
             .select(F.inline(answer(question, joined_key(dims), metric))) for question, dims, metric, where in single]
    shared = [q for q in QUESTIONS if q not in single]
    plain = list(dict.fromkeys(d for _, dims, *_ in shared for d in dims))
    answers = [answer(question, joined_key(dims), metric) for question, dims, metric, _ in shared]
    answers += [answer("top_5_customers", F.col("customer"), "revenue"),
                answer("best_suppliers", F.col("supplier").cast("string"), "on_time_share", "avg_days_to_ship")]
    found = model.query_sets([dims for _, dims, *_ in shared] + [("customer",), ("supplier",)],
                             ["revenue", "on_time_share", "avg_days_to_ship"])
    # Only customers and suppliers share a group and so compete for its first places: all their plain dimensions are null.
    by_customer = F.col("set") == len(shared)
    best = top_n_per_group(found, ["set", *plain], [
        F.when(by_customer, F.col("revenue")).otherwise(F.col("on_time_share")).desc_nulls_last(),
        F.when(~by_customer, F.col("avg_days_to_ship")).asc_nulls_last(), F.col("customer"), F.col("supplier")], TOP, ties=False)
    return union_all([*parts, best.select(F.inline(F.element_at(F.array(*answers), F.col("set") + 1)))])


def shipping_answers(sales_orders: DataFrame) -> DataFrame:
    """The questions about carriers and warehouses, from the shipments of the sales orders: every carrier's and
    warehouse's on-time share, days to ship and shipping cost."""
    measures = ("on_time_share", "avg_days_to_ship", "avg_shipping_cost", "total_fulfillments")
    questions = ("carrier_comparison", "warehouse_comparison")
    answers, _ = answered(sales_model(sales_orders), [MetricRequest((by,), measures) for by in ("carrier", "warehouse")])
    return answers.select(F.element_at(F.array(*map(F.lit, questions)), F.col("request_id")).alias("question"),
                          F.col("dimension_1").alias("answer_key"), "metric", "value")


def net_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return net_revenue(t.lineitem, t.part)


def supply_chain_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return supply_chain_metrics(t.orders, t.lineitem, t.customer, t.nation, t.region)


def supply_chain_questions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return supply_chain_questions(t.orders, t.lineitem, t.customer, t.nation, t.region, t.part).unionByName(shipping_answers(t.sales_orders))
