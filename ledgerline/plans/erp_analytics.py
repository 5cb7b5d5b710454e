"""ERP and CRM exploration: rankings, dense grids, pivots, code profiles and approximate sketches.

All run over the silver models of ``erp_crm`` or the raw extracts, aggregate before any
join or window, and never collect rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start, week_start
from ledgerline.operators.metrics import Dimension, Metric, MetricModel, Relationship, Table
from ledgerline.operators.relational import (broadcast_if_small, month_spine, top_n_per_group, union_all,
                                              union_distinct)
from ledgerline.plans.erp_crm import WON_STAGE, ErpCrmModels, distinct_headers, distinct_items
from ledgerline.sources.tables import Tables

# Currencies that get their own pivot column; all others (null included) go to "other".
MAIN_CURRENCIES = ("USD", "EUR", "JPY", "CNY")
# Coded columns profiled for unknown and malformed values: (table, column).
PROFILED_CODES = (
    ("erp_customers", "country_code"), ("erp_customers", "industry_code"), ("erp_customers", "account_group"),
    ("erp_order_headers", "order_type"), ("erp_order_headers", "currency"),
    ("crm_opportunities", "stage_name"), ("plant_issues", "severity"), ("plant_issues", "status"),
)
RETURN_ORDER_TYPES = ("RE", "CR")


def top_customers_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top k customers by line value; a distributed top-k (no global sort of all customers)."""
    per_customer = lines.groupBy("customer_number").agg(
        F.sum("line_total").alias("line_value"), F.count_distinct("order_number").alias("order_count"))
    order = [F.col("line_value").desc_nulls_last(), F.col("customer_number").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_number", "line_value", "order_count")


def monthly_company_revenue_grid(headers: DataFrame, items: DataFrame, companies: DataFrame) -> DataFrame:
    """Every month of the order span x every company, zero-filled."""
    h = distinct_headers(headers)
    lines = (distinct_items(items).join(h.filter(F.col("company_code").isNotNull()), "order_number")
             .groupBy(month_start("order_date").alias("month"), "company_code")
             .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("line_value"),
                  F.count_distinct("order_number").alias("order_count")))
    months = month_spine(h, "order_date")
    grid = months.crossJoin(F.broadcast(companies.select("company_code").distinct()))
    out = grid.join(lines, ["month", "company_code"], "left")
    return out.select("month", "company_code",
                      F.coalesce("line_value", F.lit(0)).cast("decimal(35,5)").alias("line_value"),
                      F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))


def top_materials_per_customer(lines: DataFrame, n: int = 3) -> DataFrame:
    """Top n materials of every customer by line value, ties kept (competition rank)."""
    per_pair = lines.groupBy("customer_number", "material_number", "material_description").agg(
        F.sum("line_total").alias("line_value"), F.count(F.lit(1)).alias("lines"))
    ranked = top_n_per_group(per_pair, ["customer_number"], [F.col("line_value").desc_nulls_last()], n)
    return ranked.select("customer_number", "material_number", "material_description", "rank",
                         "line_value", "lines")


def latest_won_deal_per_account(opportunities: DataFrame) -> DataFrame:
    """One most recent won deal per account, picked by an aggregate (skew-safe: a hot account's
    deals are combined map-side instead of being sorted in one task)."""
    won = (opportunities.distinct()
           .filter((F.col("stage_name") == WON_STAGE) & F.col("account_id").isNotNull()))
    # The smallest struct wins: dated before undated, latest date, priced before unpriced,
    # greatest amount, then smallest id.
    pick = F.struct(F.col("close_date").isNull().alias("undated"), (-F.unix_date("close_date")).alias("neg_day"),
                    F.col("amount").isNull().alias("unpriced"), (-F.col("amount")).alias("neg_amount"),
                    F.col("id").alias("id"), F.col("close_date").alias("close_date"), F.col("amount").alias("amount"))
    agg = won.groupBy("account_id").agg(F.min(pick).alias("_best"), F.count(F.lit(1)).alias("won_deals"))
    return agg.select("account_id", F.col("_best.id").alias("opportunity_id"),
                      F.col("_best.close_date").alias("close_date"), F.col("_best.amount").alias("amount"),
                      F.col("won_deals").cast("bigint"))


def material_type_currency_pivot(lines: DataFrame) -> DataFrame:
    """Line value by material type, one column per main currency plus 'other' and a total."""
    cur = F.col("currency")
    aggs = [F.sum(F.when(cur == c, F.col("line_total"))).alias(c.lower()) for c in MAIN_CURRENCIES]
    aggs.append(F.sum(F.when(cur.isNull() | ~cur.isin(*MAIN_CURRENCIES), F.col("line_total"))).alias("other"))
    per_type = lines.groupBy("material_type").agg(*aggs)
    cols = [c.lower() for c in MAIN_CURRENCIES] + ["other"]
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(35,5)").alias(c) for c in cols]
    out = per_type.select("material_type", *filled)
    total = out[cols[0]]
    for c in cols[1:]:
        total = total + out[c]
    return out.withColumn("total", total.cast("decimal(38,5)"))


def code_value_profile(frames: dict[str, DataFrame], columns=PROFILED_CODES) -> DataFrame:
    """Every distinct value of each coded column with its row count."""
    parts = [frames[t].groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "row_count")
             for t, c in columns]
    return union_all(parts).orderBy("table_name", "column_name", F.col("value").asc_nulls_first())


def customer_name_sources(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    erp = customers.select(F.lit("ERP").alias("source"), "name", "customer_number")
    crm = accounts.select(F.lit("CRM").alias("source"), "name",
                          F.col("erp_customer_number").alias("customer_number"))
    return union_distinct([erp, crm])


def weekly_order_value(headers: DataFrame) -> DataFrame:
    h = headers.distinct()
    is_return = F.col("order_type").isin(*RETURN_ORDER_TYPES)
    return (h.groupBy("company_code", week_start("order_date").alias("week_start"))
             .agg(F.count_distinct("order_number").alias("orders"),
                  F.sum("net_value").cast("decimal(25,2)").alias("net_value"),
                  F.count_distinct(F.when(is_return, F.col("order_number"))).alias("returns")))


def approx_customers_per_material(headers: DataFrame, items: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Distinct customers per material from one HyperLogLog sketch each (sketches merge map-side);
    lines without a material number are a group of their own."""
    lines = distinct_items(items).join(distinct_headers(headers).select("order_number", "customer_number"),
                                       "order_number")
    return lines.groupBy("material_number").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_number", log2_buckets)), F.lit(0))
        .cast("bigint").alias("approx_customers"), F.count(F.lit(1)).cast("bigint").alias("lines"))


def approx_heavy_materials(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Materials on at least ``min_share`` of all item rows. Counts combine map-side, so only one
    partial row per material and partition is shuffled; the share test needs the global total."""
    rows = items.filter(F.col("material_number").isNotNull())
    per_material = rows.groupBy("material_number").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per_material.agg(F.sum("approx_lines").alias("_total"))
    return (per_material.crossJoin(F.broadcast(total))
            .filter(F.col("approx_lines") >= F.col("_total") * F.lit(min_share))
            .select("material_number", F.col("approx_lines").cast("bigint")))


def approx_order_value_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of order net value per company from a mergeable quantile sketch."""
    h = headers.distinct().filter(F.col("net_value").isNotNull())
    q = F.percentile_approx("net_value", [0.5, 0.9, 0.99], accuracy)
    agg = h.groupBy("company_code").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("company_code", F.col("orders").cast("bigint"),
                      *[F.col("_q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def erp_order_model() -> MetricModel:
    """Order and line metrics of the ERP, each defined at its own grain."""
    return MetricModel(
        name="erp_orders",
        tables=[Table("headers", ("order_number",), "one row per order"),
                Table("items", ("order_number", "item_number"), "one row per order line")],
        relationships=[Relationship("items", "headers", (("order_number", "order_number"),))],
        dimensions=[
            Dimension("customer_number", "headers", "headers.customer_number"),
            Dimension("order_month", "headers", "trunc(headers.order_date, 'month')"),
            Dimension("company_code", "headers", "headers.company_code"),
            Dimension("order_type", "headers", "headers.order_type"),
            Dimension("material_number", "items", "items.material_number"),
        ],
        metrics=[
            Metric("order_count", "headers", "count(distinct headers.order_number)", fill=0, cast="bigint"),
            Metric("order_net_value", "headers", "sum(headers.net_value)", cast="decimal(25,2)"),
            Metric("line_count", "items", "count(1)", fill=0, cast="bigint"),
            Metric("line_quantity", "items", "sum(items.quantity)", cast="decimal(23,3)"),
            Metric("line_value", "items", "sum(items.quantity * items.unit_price)", cast="decimal(35,5)"),
        ],
    )


def order_cross_grain_metrics(headers: DataFrame, items: DataFrame) -> DataFrame:
    h = distinct_headers(headers)
    i = distinct_items(items).join(h.select("order_number"), "order_number", "left_semi")
    model = erp_order_model().bind({"headers": h, "items": i})
    return model.query(["customer_number", "order_month"],
                       ["order_count", "order_net_value", "line_count", "line_quantity", "line_value"])


# --------------------------------------------------------------------------- jobs

def top_customers_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_revenue(ErpCrmModels(spark, source_dir).lines)


def monthly_company_revenue_grid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return monthly_company_revenue_grid(t.erp_order_headers, t.erp_order_items, t.erp_companies)


def top_materials_per_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_materials_per_customer(ErpCrmModels(spark, source_dir).lines)


def latest_won_deal_per_account_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_won_deal_per_account(Tables(spark, source_dir).crm_opportunities)


def material_type_currency_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return material_type_currency_pivot(ErpCrmModels(spark, source_dir).lines)


def code_value_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return code_value_profile({name: t[name] for name, _ in PROFILED_CODES})


def customer_name_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return customer_name_sources(t.erp_customers, t.crm_accounts)


def weekly_order_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_order_value(Tables(spark, source_dir).erp_order_headers)


def approx_customers_per_material_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return approx_customers_per_material(t.erp_order_headers, t.erp_order_items)


def approx_heavy_materials_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_materials(Tables(spark, source_dir).erp_order_items)


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(Tables(spark, source_dir).erp_order_headers)


def order_cross_grain_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return order_cross_grain_metrics(t.erp_order_headers, t.erp_order_items)
