"""Follow-up on the links between CRM and ERP: repairs for broken ones, and deals without an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.erp_crm import opportunity_enriched
from ledgerline.sources.tables import Tables

# Legal forms written out at the end of a company name, and their short spelling.
LEGAL_FORMS = {"incorporated": "inc", "corporation": "corp", "limited": "ltd"}
RETURN_ORDER_TYPES = ("RE", "CR")


def company_name_form(name: str | Column) -> Column:
    """A company name without case, punctuation and spacing, its legal form written short."""
    name = F.col(name) if isinstance(name, str) else name
    form = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    for long, short in LEGAL_FORMS.items():
        form = F.regexp_replace(form, f"(^| ){long}$", f"$1{short}")
    return form


def crm_link_suggestions(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """ERP customers of the same name for every CRM account whose ERP link finds no customer."""
    links = accounts.select(F.col("erp_customer_number").alias("customer_number")).distinct()
    broken = (accounts.join(customers.select(F.col("customer_number").alias("erp_customer_number")), "erp_customer_number", "left_anti")
              .select(F.col("id").alias("account_id"), F.col("name").alias("account_name"), "erp_customer_number",
                      company_name_form("name").alias("_form")))
    named = (customers.select("customer_number", F.col("name").alias("customer_name"), company_name_form("name").alias("_form"))
             .filter(F.col("_form") != "")
             .join(links.select("customer_number", F.lit(True).alias("_linked")), "customer_number", "left"))
    counts = named.groupBy("_form").agg(F.count(F.lit(1)).alias("candidates"))
    return broken.join(named, "_form", "left").join(counts, "_form", "left").select(
        "account_id", "account_name", "erp_customer_number", "customer_number", "customer_name",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("customer_number").isNotNull(), F.coalesce("_linked", F.lit(False))).alias("is_taken"))


def won_deal_order_followup(opportunities: DataFrame, accounts: DataFrame, headers: DataFrame) -> DataFrame:
    """The first ERP order on or after each won deal's close date, deals without one first.

    Orders and deals are reduced to one row per customer and day before they are matched, so a
    customer's window holds at most one row per calendar day however many orders it has.
    """
    won = opportunity_enriched(opportunities, accounts).filter(
        (F.col("stage_category") == "WON") & F.col("erp_customer_number").isNotNull())
    sales = headers.filter(~F.coalesce(F.col("order_type").isin(*RETURN_ORDER_TYPES), F.lit(False)) & F.col("order_date").isNotNull())
    order_days = sales.select(F.col("customer_number").alias("erp_customer_number"), F.col("order_date").alias("close_date"), "order_number")
    deal_days = won.filter(F.col("close_date").isNotNull()).select("erp_customer_number", "close_date", F.lit(None).cast("string").alias("order_number"))
    days = order_days.unionByName(deal_days).groupBy("erp_customer_number", "close_date").agg(F.min("order_number").alias("order_number"))
    from_here_on = Window.partitionBy("erp_customer_number").orderBy(F.col("close_date").desc())
    order = F.when(F.col("order_number").isNotNull(), F.struct(F.col("close_date").alias("day"), "order_number"))
    following = days.select("erp_customer_number", "close_date", F.min(order).over(from_here_on).alias("_next"))
    return (won.join(following, ["erp_customer_number", "close_date"], "left")
            .select("opportunity_id", "account_id", "erp_customer_number", "close_date", "opportunity_amount",
                    F.col("_next.order_number").alias("next_order_number"), F.col("_next.day").alias("next_order_date"),
                    F.datediff("_next.day", "close_date").alias("days_to_order"),
                    F.when(F.col("close_date").isNotNull(), F.col("_next").isNotNull()).alias("has_order"))
            .orderBy(F.col("has_order").asc_nulls_last(), F.col("opportunity_amount").desc_nulls_last(), "opportunity_id"))


def crm_link_suggestions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return crm_link_suggestions(t.crm_accounts, t.erp_customers)


def won_deal_order_followup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return won_deal_order_followup(t.crm_opportunities, t.crm_accounts, t.erp_order_headers)
