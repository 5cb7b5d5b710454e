"""ERP and CRM integration: silver and gold models, revenue reconciliation and link checks.

Every function takes and returns DataFrames; the ``*_job`` functions read the raw extracts
from a source folder and are what the command line and scheduled runs call.

Join keys match as exact text (no trimming, padding or case folding), as the source
systems store them. Repeated identical extract rows count once wherever a model says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import decode, month_start
from ledgerline.operators.relational import broadcast_if_small, union_all
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Tables

# Industry code to sector name, as the ERP customer master defines them.
INDUSTRY_SECTORS = {
    "MACH": "Machinery", "META": "Metals", "AUTO": "Automotive",
    "ELEC": "Electronics", "CHEM": "Chemicals", "TECH": "Technology",
}
# Account group to customer type; any other group is "Other".
CUSTOMER_TYPES = {"ZDOM": "Domestic", "ZINT": "International"}
# Material type to type name; any other type keeps its code.
MATERIAL_TYPES = {"FERT": "Finished Goods", "ROH": "Raw Material", "HALB": "Semi-Finished"}
# Opportunity stage (exact text) to stage category; anything else is EARLY_STAGE.
STAGE_CATEGORIES = {"Closed Won": "WON", "Closed Lost": "LOST", "Negotiation": "LATE_STAGE", "Proposal": "LATE_STAGE"}
WON_STAGE = "Closed Won"
ENGAGEMENT_STATUSES = ("Active - Both Systems", "Active - ERP Only", "Active - CRM Only", "Inactive")

DEFAULT_START = dt.date(2026, 1, 1)
DEFAULT_END = dt.date(2026, 6, 1)
DEFAULT_THRESHOLD = 10.0


# --------------------------------------------------------------------------- dedupe helpers

def distinct_headers(headers: DataFrame) -> DataFrame:
    """Headers with identical repeats removed, hash-partitioned by order_number so the join
    to the lines that follows needs no second shuffle."""
    return headers.repartition("order_number").distinct()


def distinct_items(items: DataFrame) -> DataFrame:
    """Item rows with identical repeats removed, partitioned like ``distinct_headers``."""
    return items.repartition("order_number").distinct()


# --------------------------------------------------------------------------- silver models

def customer_master(customers: DataFrame, countries: DataFrame, companies: DataFrame,
                    accounts: DataFrame) -> DataFrame:
    """One row per ERP customer x company of its country x CRM account linked by customer number."""
    country_text = broadcast_if_small(
        countries.filter(F.col("language") == "E").select("country_code", "country_name"))
    company = broadcast_if_small(companies.select(
        "country_code", "company_code", "company_name", F.col("currency").alias("company_currency")))
    crm = accounts.select(
        F.col("erp_customer_number").alias("_link"),
        F.col("id").alias("crm_account_id"), F.col("name").alias("crm_account_name"),
        F.col("industry").alias("crm_industry"), F.col("annual_revenue").alias("crm_annual_revenue"),
        F.col("owner_name").alias("crm_owner"), F.col("created_date").alias("crm_created_date"))
    c = customers.alias("c")
    out = (c.join(country_text.alias("t"), F.col("c.country_code") == F.col("t.country_code"), "left")
            .join(company.alias("k"), F.col("c.country_code") == F.col("k.country_code"), "left")
            .join(crm, F.col("c.customer_number") == crm["_link"], "left"))
    return out.select(
        F.col("c.customer_number").alias("customer_number"),
        F.col("c.name").alias("customer_name"),
        F.col("c.name_2").alias("customer_name_2"),
        F.col("c.street").alias("street_address"),
        F.col("c.city").alias("city"),
        F.col("c.postal_code").alias("postal_code"),
        F.col("c.country_code").alias("country_code"),
        F.col("t.country_name").alias("country_name"),
        F.col("c.industry_code").alias("industry_sector_code"),
        decode(F.col("c.industry_code"), INDUSTRY_SECTORS).alias("industry_sector_name"),
        F.col("c.account_group").alias("account_group"),
        decode(F.col("c.account_group"), CUSTOMER_TYPES, "Other").alias("customer_type"),
        F.col("k.company_code").alias("company_code"),
        F.col("k.company_name").alias("company_name"),
        F.col("k.company_currency").alias("company_currency"),
        "crm_account_id", "crm_account_name", "crm_industry", "crm_annual_revenue", "crm_owner",
        "crm_created_date",
        F.col("crm_account_id").isNotNull().alias("is_linked"),
    )


def order_lines_enriched(headers: DataFrame, items: DataFrame, materials: DataFrame) -> DataFrame:
    """Distinct ERP lines with their header (inner) and material (left), line total and weight."""
    h = distinct_headers(headers).alias("h")
    i = distinct_items(items).alias("i")
    m = broadcast_if_small(materials).alias("m")
    out = (i.join(h, F.col("i.order_number") == F.col("h.order_number"), "inner")
            .join(m, F.col("i.material_number") == F.col("m.material_number"), "left"))
    qty, price, weight = F.col("i.quantity"), F.col("i.unit_price"), F.col("m.gross_weight")
    return out.select(
        F.col("i.order_number").alias("order_number"),
        F.col("i.item_number").alias("item_number"),
        F.col("h.order_date").alias("order_date"),
        F.col("h.customer_number").alias("customer_number"),
        F.col("h.order_type").alias("order_type"),
        F.col("h.company_code").alias("company_code"),
        F.col("h.sales_org").alias("sales_org"),
        F.col("i.material_number").alias("material_number"),
        F.col("m.description").alias("material_description"),
        F.col("m.material_type").alias("material_type"),
        decode(F.col("m.material_type"), MATERIAL_TYPES).alias("material_type_name"),
        F.col("m.material_group").alias("material_group"),
        qty.alias("order_quantity"),
        F.col("m.unit").alias("unit_of_measure"),
        price.alias("unit_price"),
        F.col("h.currency").alias("currency"),
        (qty * price).alias("line_total"),
        F.col("h.net_value").alias("order_net_value"),
        F.col("i.plant").alias("plant"),
        F.col("i.storage_location").alias("storage_location"),
        weight.alias("gross_weight_per_unit"),
        F.col("m.weight_unit").alias("weight_unit"),
        (qty * weight).alias("total_weight"),
    )


def stage_category(stage: Column) -> Column:
    return decode(stage, STAGE_CATEGORIES, "EARLY_STAGE")


def opportunity_enriched(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct opportunities inner-joined to their account, with stage category and days to close."""
    o = opportunities.distinct().alias("o")
    a = accounts.alias("a")
    out = o.join(a, F.col("o.account_id") == F.col("a.id"), "inner")
    return out.select(
        F.col("o.id").alias("opportunity_id"),
        F.col("o.name").alias("opportunity_name"),
        F.col("o.amount").alias("opportunity_amount"),
        F.col("o.stage_name").alias("stage"),
        stage_category(F.col("o.stage_name")).alias("stage_category"),
        F.col("o.close_date").alias("close_date"),
        F.col("o.type").alias("opportunity_type"),
        F.col("o.lead_source").alias("lead_source"),
        F.col("o.created_date").alias("created_date"),
        F.datediff(F.col("o.close_date"), F.col("o.created_date")).alias("days_to_close"),
        F.col("o.account_id").alias("account_id"),
        F.col("a.name").alias("account_name"),
        F.col("a.erp_customer_number").alias("erp_customer_number"),
        F.col("a.industry").alias("industry"),
        F.col("a.billing_country").alias("billing_country"),
        F.col("a.annual_revenue").alias("annual_revenue"),
        F.col("a.owner_name").alias("account_owner"),
    )


# --------------------------------------------------------------------------- gold models

def customer_360(master: DataFrame, lines: DataFrame, opps: DataFrame) -> DataFrame:
    """ERP order history and CRM deals per customer master row, aggregated before joining."""
    # Counted over orders and over materials already made distinct, so no line is copied before a shuffle.
    per_order = lines.groupBy("customer_number", "order_number").agg(
        F.sum("line_total").alias("value"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    orders = per_order.groupBy("customer_number").agg(
        F.count("order_number").alias("total_erp_orders"), F.sum("value").cast(per_order.schema["value"].dataType).alias("total_erp_order_value"),
        F.min("first").alias("erp_first_order"), F.max("last").alias("erp_last_order"))
    materials = lines.select("customer_number", "material_number").distinct().groupBy("customer_number").agg(
        F.count("material_number").alias("unique_materials"))
    erp = orders.join(materials, "customer_number", "left")
    won = F.col("stage_category") == "WON"
    open_ = F.col("stage_category").isin("LATE_STAGE", "EARLY_STAGE")
    crm = (opps.filter(F.col("erp_customer_number").isNotNull())
           .groupBy(F.col("erp_customer_number").alias("_crm_customer"))
           .agg(F.count(F.lit(1)).alias("total_opportunities"),
                F.sum(F.when(won, F.col("opportunity_amount"))).alias("won_revenue"),
                F.sum(F.when(open_, F.col("opportunity_amount"))).alias("open_deal_value"),
                F.count_if(won).alias("won_deals"),
                F.avg(F.when(won, F.col("days_to_close"))).alias("avg_days_to_close")))
    out = (master.join(erp, "customer_number", "left")
                 .join(crm, master["customer_number"] == crm["_crm_customer"], "left"))
    zero = F.lit(0)
    orders = F.coalesce("total_erp_orders", zero)
    won_deals = F.coalesce("won_deals", zero)
    status = (F.when((orders > 0) & (won_deals > 0), ENGAGEMENT_STATUSES[0])
               .when(orders > 0, ENGAGEMENT_STATUSES[1])
               .when(won_deals > 0, ENGAGEMENT_STATUSES[2])
               .otherwise(ENGAGEMENT_STATUSES[3]))
    return out.select(
        "customer_number", "customer_name", "country_name", "city", "industry_sector_name", "customer_type",
        "company_code", "company_name", "company_currency", "crm_account_id", "is_linked",
        "crm_account_name", "crm_owner", "crm_annual_revenue",
        orders.cast("bigint").alias("total_erp_orders"),
        F.coalesce("total_erp_order_value", zero).alias("total_erp_order_value"),
        "erp_first_order", "erp_last_order",
        F.coalesce("unique_materials", zero).cast("bigint").alias("unique_materials"),
        F.coalesce("total_opportunities", zero).cast("bigint").alias("total_opportunities"),
        F.coalesce("won_revenue", zero).alias("won_revenue"),
        F.coalesce("open_deal_value", zero).alias("open_deal_value"),
        won_deals.cast("bigint").alias("won_deals"),
        "avg_days_to_close",
        status.alias("engagement_status"),
    )


def erp_customer_attributes(customers: DataFrame, countries: DataFrame) -> DataFrame:
    """Per ERP customer: name, language-E country text and decoded industry (one row per customer)."""
    text = broadcast_if_small(countries.filter(F.col("language") == "E").select("country_code", "country_name"))
    return customers.join(text, "country_code", "left").select(
        F.col("customer_number").alias("_erp_customer"),
        F.col("name").alias("_erp_name"),
        F.col("country_name").alias("_erp_country"),
        decode(F.col("industry_code"), INDUSTRY_SECTORS).alias("_erp_industry"),
    )


def revenue_summary(customers: DataFrame, countries: DataFrame, lines: DataFrame,
                    opps: DataFrame) -> DataFrame:
    """ERP line revenue and CRM won deals per customer and month, full-joined on both."""
    erp = (lines.groupBy("customer_number", F.col("currency").alias("erp_currency"), "company_code",
                         month_start("order_date").alias("revenue_month"))
                .agg(F.count_distinct("order_number").alias("erp_order_count"),
                     F.sum("line_total").alias("erp_order_revenue"),
                     F.sum("total_weight").alias("total_weight_shipped"))
                .withColumn("_erp", F.lit(True)))
    # A link shared by two accounts names the group after the account with the smallest id.
    crm = (opps.filter((F.col("stage_category") == "WON") & F.col("erp_customer_number").isNotNull())
               .groupBy(F.col("erp_customer_number").alias("customer_number"),
                        month_start("close_date").alias("revenue_month"))
               .agg(F.count(F.lit(1)).alias("crm_deal_count"),
                    F.sum("opportunity_amount").alias("crm_closed_revenue"),
                    F.min_by(F.struct("account_name", "billing_country", "industry"),
                             F.col("account_id")).alias("_crm"))
               .withColumn("_crm_side", F.lit(True)))
    joined = erp.join(crm, ["customer_number", "revenue_month"], "full")
    attrs = erp_customer_attributes(customers, countries)
    out = joined.join(attrs, joined["customer_number"] == attrs["_erp_customer"], "left")
    zero = F.lit(0)
    erp_rev = F.coalesce("erp_order_revenue", zero)
    crm_rev = F.coalesce("crm_closed_revenue", zero)
    source = (F.when(F.col("_erp").isNotNull() & F.col("_crm_side").isNotNull(), "Both Systems")
               .when(F.col("_erp").isNotNull(), "ERP Only").otherwise("CRM Only"))
    return out.select(
        "customer_number",
        F.coalesce("_erp_name", "_crm.account_name").alias("customer_name"),
        F.coalesce("_erp_country", "_crm.billing_country").alias("country_name"),
        F.coalesce("_erp_industry", "_crm.industry").alias("industry"),
        "revenue_month", "erp_currency", "company_code",
        F.coalesce("erp_order_count", zero).cast("bigint").alias("erp_order_count"),
        erp_rev.alias("erp_order_revenue"),
        F.coalesce("total_weight_shipped", zero).alias("total_weight_shipped"),
        F.coalesce("crm_deal_count", zero).cast("bigint").alias("crm_deal_count"),
        crm_rev.alias("crm_closed_revenue"),
        (erp_rev - crm_rev).alias("revenue_variance"),
        source.alias("data_source"),
    )


# --------------------------------------------------------------------------- reconciliation

def reconcile(summary: DataFrame, start_month: dt.date = DEFAULT_START, end_month: dt.date = DEFAULT_END,
              threshold: float = DEFAULT_THRESHOLD, customer_number: str | None = None) -> DataFrame:
    """Customer-months in [start_month, end_month] with variance percent and a flag above ``threshold``."""
    rows = summary.filter(F.col("revenue_month").between(F.lit(start_month), F.lit(end_month)))
    if customer_number is not None:
        rows = rows.filter(F.col("customer_number") == customer_number)
    erp, crm, var = F.col("erp_order_revenue"), F.col("crm_closed_revenue"), F.col("revenue_variance")
    pct = (F.when((erp == 0) & (crm == 0), F.lit(0.0))
            .when(erp == 0, F.lit(100.0))
            .otherwise(F.round(F.abs(var).cast("double") / erp.cast("double") * 100, 1)))
    return (rows.withColumn("variance_pct", pct)
                .withColumn("is_flagged", F.coalesce(F.col("variance_pct") > F.lit(threshold), F.lit(False)))
                .orderBy(F.abs(var).desc(), F.col("customer_number").asc_nulls_first(),
                         F.col("revenue_month").asc_nulls_first()))


def reconciliation_summary(reconciled: DataFrame) -> DataFrame:
    """One row: customers analysed, matched, flagged and in one system only; unreconciled amount; match rate."""
    flagged = F.col("is_flagged")
    one_side = F.col("data_source").isin("ERP Only", "CRM Only")
    agg = reconciled.agg(
        F.count_distinct("customer_number").alias("customers_analysed"),
        F.count_distinct(F.when(flagged, F.col("customer_number"))).alias("customers_flagged"),
        F.count_distinct(F.when(one_side, F.col("customer_number"))).alias("customers_one_system"),
        F.sum(F.when(flagged, F.abs("revenue_variance"))).alias("_unreconciled"),
    )
    analysed = F.col("customers_analysed")
    return agg.select(
        analysed.cast("bigint").alias("customers_analysed"),
        (analysed - F.col("customers_flagged")).cast("bigint").alias("customers_matched"),
        F.col("customers_flagged").cast("bigint").alias("customers_flagged"),
        F.col("customers_one_system").cast("bigint").alias("customers_one_system"),
        F.coalesce("_unreconciled", F.lit(0)).cast("decimal(38,5)").alias("unreconciled_amount"),
        F.try_divide((analysed - F.col("customers_flagged")).cast("double"), analysed.cast("double"))
         .alias("match_rate"),
    )


def reconciliation_detail(reconciled: DataFrame, lines: DataFrame, opps: DataFrame,
                          start_month: dt.date = DEFAULT_START, end_month: dt.date = DEFAULT_END) -> DataFrame:
    """ERP lines and CRM won deals of every flagged customer in the period, side by side."""
    flagged = reconciled.filter("is_flagged").select("customer_number").distinct()
    lo, hi = F.lit(start_month), F.last_day(F.lit(end_month))
    erp = (lines.filter(F.col("order_date").between(lo, hi))
                .join(flagged, "customer_number", "left_semi")
                .select("customer_number", F.lit("ERP").alias("side"),
                        F.col("order_number").alias("reference"), F.col("item_number").alias("item"),
                        F.col("order_date").alias("event_date"), F.col("material_description").alias("description"),
                        F.col("order_quantity").alias("quantity"), "unit_price",
                        F.col("line_total").cast("decimal(25,5)").alias("amount"), "currency",
                        F.lit(None).cast("string").alias("stage")))
    crm = (opps.filter((F.col("stage_category") == "WON") & F.col("close_date").between(lo, hi))
               .join(flagged, opps["erp_customer_number"] == flagged["customer_number"], "left_semi")
               .select(F.col("erp_customer_number").alias("customer_number"), F.lit("CRM").alias("side"),
                       F.col("opportunity_id").alias("reference"), F.lit(None).cast("string").alias("item"),
                       F.col("close_date").alias("event_date"), F.col("opportunity_name").alias("description"),
                       F.lit(None).cast("decimal(13,3)").alias("quantity"),
                       F.lit(None).cast("decimal(11,2)").alias("unit_price"),
                       F.col("opportunity_amount").cast("decimal(25,5)").alias("amount"),
                       F.lit(None).cast("string").alias("currency"), F.col("stage")))
    return erp.unionByName(crm)


# --------------------------------------------------------------------------- onboarding and link health

def won_by_account(opportunities: DataFrame) -> DataFrame:
    """Count and amount of distinct 'Closed Won' opportunities per account_id (pre-aggregated)."""
    return (opportunities.distinct().filter(F.col("stage_name") == WON_STAGE)
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("_won_deals"), F.sum("amount").alias("_won_amount")))


def onboarding_status(accounts: DataFrame, opportunities: DataFrame, master: DataFrame, lines: DataFrame,
                      as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Every CRM account with its onboarding status into ERP, accounts needing action first."""
    acc = accounts.distinct()
    lookups = master.select(F.col("customer_number").alias("_m_customer"), "country_name", "company_name").distinct()
    orders = lines.groupBy(F.col("customer_number").alias("_o_customer")).agg(
        F.count_distinct("order_number").alias("_orders"))
    won = won_by_account(opportunities)
    out = (acc.join(lookups, acc["erp_customer_number"] == lookups["_m_customer"], "left")
              .join(won, acc["id"] == won["account_id"], "left")
              .join(orders, acc["erp_customer_number"] == orders["_o_customer"], "left"))
    link = F.col("erp_customer_number")
    won_deals = F.coalesce("_won_deals", F.lit(0)).cast("bigint")
    erp_orders = F.coalesce("_orders", F.lit(0)).cast("bigint")
    days = F.datediff(F.lit(as_of), F.col("created_date"))
    status = (F.when(link.isNotNull() & F.col("country_name").isNotNull() & F.col("company_name").isNotNull()
                     & (erp_orders > 0), "COMPLETE")
               .when(link.isNotNull(), "LINKED_INCOMPLETE")
               .when((won_deals > 0) | (F.col("annual_revenue") > 1000000) | (days > 90), "UNLINKED_INVESTIGATE")
               .otherwise("UNLINKED_OK"))
    priority = decode(F.col("status"), {"UNLINKED_INVESTIGATE": "1", "LINKED_INCOMPLETE": "2", "COMPLETE": "3",
                               "UNLINKED_OK": "4"}).cast("int")
    return (out.select(
                F.col("id").alias("account_id"), F.col("name").alias("account_name"), "industry",
                "annual_revenue", link.alias("erp_link"), F.col("created_date").alias("crm_created"),
                days.alias("days_in_crm"), won_deals.alias("won_deals"),
                F.coalesce("_won_amount", F.lit(0)).cast("decimal(28,2)").alias("won_amount"),
                "country_name", "company_name", erp_orders.alias("erp_order_count"),
                status.alias("status"))
               .withColumn("priority", priority)
               .orderBy("priority", F.col("won_amount").desc(), "account_id",
                        F.col("company_name").asc_nulls_first()))


def onboarding_status_counts(status: DataFrame) -> DataFrame:
    per_account = status.select("account_id", "status", "priority", "won_amount").distinct()
    return (per_account.groupBy("status", "priority")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.sum("won_amount").cast("decimal(28,2)").alias("won_amount"))
            .orderBy("priority"))


def onboarding_gaps(master: DataFrame) -> DataFrame:
    missing = F.col("country_name").isNull() | F.col("company_name").isNull()
    return master.filter(F.col("is_linked") & missing).select(
        "customer_number", "customer_name", "country_code", "company_code",
        F.when(F.col("country_name").isNull(), "MISSING").otherwise("OK").alias("country_lookup"),
        F.when(F.col("company_name").isNull(), "MISSING").otherwise("OK").alias("company_lookup"),
        "crm_account_id", "crm_account_name")


def unlinked_exposure(accounts: DataFrame, opportunities: DataFrame, won_only: bool = False) -> DataFrame:
    """CRM accounts with a null or empty ERP link and the deal value on them."""
    link = F.col("erp_customer_number")
    unlinked = accounts.distinct().filter(link.isNull() | (link == ""))
    won = F.col("stage_name") == WON_STAGE
    per_account = (opportunities.distinct().groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("_n"), F.count_if(won).alias("_won"),
                        F.sum(F.when(won, F.col("amount"))).alias("_won_rev"),
                        F.sum("amount").alias("_risk")))
    out = unlinked.join(per_account, unlinked["id"] == per_account["account_id"], "left")
    zero = F.lit(0)
    res = out.select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"), "industry", "billing_country",
        "owner_name", "annual_revenue",
        F.coalesce("_n", zero).cast("bigint").alias("total_opportunities"),
        F.coalesce("_won", zero).cast("bigint").alias("closed_won_deals"),
        F.coalesce("_won_rev", zero).cast("decimal(28,2)").alias("closed_won_revenue"),
        F.coalesce("_risk", zero).cast("decimal(28,2)").alias("value_at_risk"))
    if won_only:
        res = res.filter(F.col("closed_won_deals") > 0)
    return res.orderBy(F.col("value_at_risk").desc(), "account_id")


def account_variance(accounts: DataFrame, opportunities: DataFrame, headers: DataFrame) -> DataFrame:
    """Lifetime CRM won revenue against ERP header totals for linked accounts with wins."""
    link = F.col("erp_customer_number")
    linked = accounts.distinct().filter(link.isNotNull() & (link != ""))
    won = opportunities.distinct().filter(F.col("stage_name") == WON_STAGE).select(
        F.col("account_id"), F.col("amount"))
    crm = (linked.join(won, linked["id"] == won["account_id"], "inner")
           .groupBy("erp_customer_number", F.col("name").alias("account_name"), "industry", "owner_name")
           .agg(F.count(F.lit(1)).alias("crm_won_deals"), F.sum("amount").alias("crm_won_total")))
    erp = (headers.distinct().groupBy(F.col("customer_number").alias("_erp_customer"))
           .agg(F.count_distinct("order_number").alias("_erp_orders"), F.sum("net_value").alias("_erp_total"),
                F.lit(True).alias("_erp_seen")))
    out = crm.join(erp, crm["erp_customer_number"] == erp["_erp_customer"], "left")
    seen = F.col("_erp_seen").isNotNull()
    erp_total = F.when(seen, F.col("_erp_total")).otherwise(F.lit(0).cast("decimal(25,2)"))
    crm_total = F.col("crm_won_total")
    delta = crm_total - erp_total
    bigger = F.greatest(crm_total, erp_total)
    ratio = F.try_divide(F.abs(delta).cast("double"), bigger.cast("double"))
    pct = (F.when((erp_total == 0) & (crm_total > 0), F.lit(100.0))
            .when(crm_total == 0, F.lit(0.0))
            .otherwise(F.round(F.try_divide(F.abs(delta).cast("double"), bigger.cast("double")) * 100, 1)))
    flag = (F.when((erp_total == 0) & (crm_total > 0), "NO ERP ORDERS")
             .when(F.coalesce(ratio > 0.10, F.lit(False)), "VARIANCE > 10%")
             .otherwise("OK"))
    return out.select(
        "erp_customer_number", "account_name", "industry", "owner_name",
        F.col("crm_won_deals").cast("bigint").alias("crm_won_deals"),
        crm_total.cast("decimal(28,2)").alias("crm_won_total"),
        F.when(seen, F.col("_erp_orders")).otherwise(F.lit(0)).cast("bigint").alias("erp_order_count"),
        erp_total.cast("decimal(25,2)").alias("erp_order_total"),
        delta.cast("decimal(29,2)").alias("revenue_delta"),
        F.when(crm_total.isNull(), F.lit(None).cast("double")).otherwise(pct).alias("variance_pct"),
        flag.alias("flag"))


def health_scorecard(exposure: DataFrame, variance: DataFrame) -> DataFrame:
    """One-row PASS / WARN / FAIL verdict over unlinked exposure and account variance."""
    e = exposure.agg(
        F.count(F.lit(1)).alias("unlinked_accounts"),
        F.coalesce(F.sum("value_at_risk"), F.lit(0)).cast("decimal(38,2)").alias("value_at_risk"),
        F.coalesce(F.sum("closed_won_revenue"), F.lit(0)).cast("decimal(38,2)").alias("won_revenue_at_risk"),
        F.count_if(F.col("closed_won_deals") > 0).alias("unlinked_won_accounts"))
    flagged = F.col("flag").isin("VARIANCE > 10%", "NO ERP ORDERS")
    v = variance.agg(
        F.count_if(F.col("flag") == "VARIANCE > 10%").alias("variance_flags"),
        F.count_if(F.col("flag") == "NO ERP ORDERS").alias("no_erp_order_flags"),
        F.coalesce(F.sum(F.when(flagged, F.abs("revenue_delta"))), F.lit(0)).cast("decimal(38,2)")
         .alias("flagged_delta"))
    out = e.crossJoin(v)
    overall = (F.when((F.col("unlinked_won_accounts") > 0) | (F.col("no_erp_order_flags") > 0), "FAIL")
                .when((F.col("unlinked_accounts") > 0) | (F.col("variance_flags") > 0), "WARN")
                .otherwise("PASS"))
    return out.select(
        F.col("unlinked_accounts").cast("bigint"), "value_at_risk", "won_revenue_at_risk",
        F.col("unlinked_won_accounts").cast("bigint"), F.col("variance_flags").cast("bigint"),
        F.col("no_erp_order_flags").cast("bigint"), "flagged_delta", overall.alias("overall"))


def crm_link_anomalies(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts whose ERP link is null, empty, padded, missing zeros, dangling or shared."""
    keys = customers.select(F.col("customer_number").alias("_key")).distinct()
    link = F.col("erp_customer_number")
    holders = (accounts.filter(link.isNotNull() & (link != "")).groupBy(link.alias("_shared_link"))
               .agg(F.count_distinct("id").alias("_holders")))
    trimmed = F.trim(link)
    padded = F.lpad(link, 10, "0")
    acc = accounts.select("id", "name", "erp_customer_number",
                          trimmed.alias("_trimmed"), padded.alias("_padded"))
    exact_k = keys.select(F.col("_key").alias("_exact"))
    trim_k = keys.select(F.col("_key").alias("_trim_hit"))
    pad_k = keys.select(F.col("_key").alias("_pad_hit"))
    out = (acc.join(exact_k, acc["erp_customer_number"] == exact_k["_exact"], "left")
              .join(trim_k, acc["_trimmed"] == trim_k["_trim_hit"], "left")
              .join(pad_k, acc["_padded"] == pad_k["_pad_hit"], "left")
              .join(holders, acc["erp_customer_number"] == holders["_shared_link"], "left"))
    only_digits = link.rlike("^[0-9]+$")
    issue = (F.when(link.isNull(), "NULL")
              .when(link == "", "EMPTY")
              .when((link != F.col("_trimmed")) & F.col("_trim_hit").isNotNull(), "PADDED")
              .when(only_digits & (F.length(link) < 10) & F.col("_pad_hit").isNotNull(), "MISSING_ZEROS")
              .when(F.col("_exact").isNull(), "NO_SUCH_CUSTOMER")
              .when(F.col("_holders") > 1, "SHARED"))
    repaired = (F.when(issue == "PADDED", F.col("_trim_hit"))
                 .when(issue == "MISSING_ZEROS", F.col("_pad_hit"))
                 .when(issue == "SHARED", F.col("_exact")))
    return (out.withColumn("issue", issue).filter(F.col("issue").isNotNull())
               .select(F.col("id").alias("account_id"), F.col("name").alias("account_name"),
                       "erp_customer_number", "issue", repaired.alias("repaired_customer_number")))


# --------------------------------------------------------------------------- data tests

def _not_null(model: str, df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("not_null").alias("test"),
        "failures")


def _unique(model: str, df: DataFrame, column: str) -> DataFrame:
    dupes = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
               .agg(F.count_if(F.col("count") > 1).alias("failures")))
    return dupes.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                        F.lit("unique").alias("test"), "failures")


def _accepted(model: str, df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*values)
    return df.agg(F.count_if(bad).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("accepted_values").alias("test"),
        "failures")


def silver_data_tests(master: DataFrame, lines: DataFrame, opps: DataFrame, c360: DataFrame,
                      summary: DataFrame) -> DataFrame:
    """The nine declared tests on the silver and gold models; one row each, failures counted."""
    tests = [
        _not_null("customer_master", master, "customer_number"),
        _unique("customer_master", master, "customer_number"),
        _not_null("order_lines_enriched", lines, "order_number"),
        _not_null("opportunity_enriched", opps, "opportunity_id"),
        _unique("opportunity_enriched", opps, "opportunity_id"),
        _not_null("customer_360", c360, "customer_number"),
        _unique("customer_360", c360, "customer_number"),
        _accepted("customer_360", c360, "engagement_status", ENGAGEMENT_STATUSES),
        _not_null("revenue_summary", summary, "revenue_month"),
    ]
    return union_all(tests).select("model", "column_name", "test", F.col("failures").cast("bigint"),
                                   (F.col("failures") == 0).alias("passed"))


def _check(name: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint"))


def relationship_tests(customers: DataFrame, companies: DataFrame, materials: DataFrame, headers: DataFrame,
                       items: DataFrame, accounts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Orphan keys, repeated grain and join fan-out in the raw extracts."""
    count = F.count(F.lit(1)).alias("failures")
    pairs = items.select("order_number", "item_number", "material_number").distinct()
    orphan_items = (pairs.join(headers.select("order_number"), "order_number", "left_anti")
                    .select("order_number", "item_number").distinct().agg(count))
    header_keys = headers.select("order_number", "customer_number").distinct()
    orphan_headers = (header_keys.join(customers.select(F.col("customer_number")), "customer_number", "left_anti")
                      .select("order_number").distinct().agg(count))
    orphan_materials = (pairs.join(materials.select("material_number"), "material_number", "left_anti")
                        .select("order_number", "item_number").distinct().agg(count))
    opp_keys = opportunities.filter(F.col("account_id").isNotNull()).select("id", "account_id").distinct()
    orphan_opps = (opp_keys.join(accounts.select(F.col("id").alias("account_id")), "account_id", "left_anti")
                   .select("id").distinct().agg(count))
    rep_headers = headers.groupBy("order_number").count().filter(F.col("count") > 1).agg(count)
    rep_items = items.groupBy("order_number", "item_number").count().filter(F.col("count") > 1).agg(count)
    rep_opps = opportunities.groupBy("id").count().filter(F.col("count") > 1).agg(count)
    multi_company = (companies.groupBy("country_code").agg(F.count(F.lit(1)).alias("_n"))
                     .filter(F.col("_n") > 1).select("country_code"))
    company_fanout = (customers.join(F.broadcast(multi_company), "country_code", "left_semi")
                      .select("customer_number").distinct().agg(count))
    link = F.col("erp_customer_number")
    link_fanout = (accounts.filter(link.isNotNull() & (link != "")).groupBy(link)
                   .agg(F.count_distinct("id").alias("_n")).filter(F.col("_n") > 1).agg(count))
    return union_all([
        _check("orphan_item_orders", orphan_items),
        _check("orphan_header_customers", orphan_headers),
        _check("orphan_item_materials", orphan_materials),
        _check("orphan_opportunity_accounts", orphan_opps),
        _check("repeated_header_keys", rep_headers),
        _check("repeated_item_grain", rep_items),
        _check("repeated_opportunity_ids", rep_opps),
        _check("company_fanout", company_fanout),
        _check("link_fanout", link_fanout),
    ])


def header_line_consistency(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header net value disagrees with their lines, lack lines or lack prices."""
    h = distinct_headers(headers)
    lines = (distinct_items(items).groupBy("order_number")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum(F.col("quantity") * F.col("unit_price")).alias("line_value"),
                  F.max(F.col("unit_price").isNull()).alias("_price_missing")))
    out = h.join(lines, "order_number", "left")
    n = F.coalesce("line_count", F.lit(0))
    status = (F.when(n == 0, "NO LINES")
               .when(F.col("net_value").isNull(), "NULL NET VALUE")
               .when(F.col("_price_missing"), "LINE PRICE MISSING")
               .when(F.col("net_value") != F.col("line_value"), "MISMATCH"))
    return (out.withColumn("status", status).filter(F.col("status").isNotNull())
               .select("order_number", "customer_number", "order_type", "net_value",
                       F.col("line_value").cast("decimal(35,5)"), n.cast("bigint").alias("line_count"),
                       (F.col("net_value") - F.col("line_value")).cast("decimal(36,5)").alias("difference"),
                       "status"))


# --------------------------------------------------------------------------- jobs (source folder in, DataFrame out)

class ErpCrmModels:
    """The silver models of one source folder, built lazily and reused within a job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.t = Tables(spark, source_dir)
        self._master = self._lines = self._opps = None

    @property
    def master(self) -> DataFrame:
        if self._master is None:
            t = self.t
            self._master = customer_master(t.erp_customers, t.erp_countries, t.erp_companies, t.crm_accounts)
        return self._master

    @property
    def lines(self) -> DataFrame:
        if self._lines is None:
            t = self.t
            self._lines = order_lines_enriched(t.erp_order_headers, t.erp_order_items, t.erp_materials)
        return self._lines

    @property
    def opps(self) -> DataFrame:
        if self._opps is None:
            self._opps = opportunity_enriched(self.t.crm_opportunities, self.t.crm_accounts)
        return self._opps

    def c360(self) -> DataFrame:
        return customer_360(self.master, self.lines, self.opps)

    def summary(self) -> DataFrame:
        return revenue_summary(self.t.erp_customers, self.t.erp_countries, self.lines, self.opps)

    def reconciled(self, start=DEFAULT_START, end=DEFAULT_END, threshold=DEFAULT_THRESHOLD, customer=None):
        return reconcile(self.summary(), start, end, threshold, customer)


def customer_master_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark, "erp_crm").write(ErpCrmModels(spark, source_dir).master, "customer_master")


def order_lines_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark, "erp_crm").write(ErpCrmModels(spark, source_dir).lines, "order_lines_enriched")


def opportunity_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark, "erp_crm").write(ErpCrmModels(spark, source_dir).opps, "opportunity_enriched")


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark, "erp_crm").write(ErpCrmModels(spark, source_dir).c360(), "customer_360")


def revenue_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark, "erp_crm").write(ErpCrmModels(spark, source_dir).summary(), "revenue_summary")


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ErpCrmModels(spark, source_dir).reconciled()


def reconciliation_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation_summary(ErpCrmModels(spark, source_dir).reconciled())


def reconciliation_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ErpCrmModels(spark, source_dir)
    return reconciliation_detail(m.reconciled(), m.lines, m.opps)


def onboarding_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ErpCrmModels(spark, source_dir)
    return onboarding_status(m.t.crm_accounts, m.t.crm_opportunities, m.master, m.lines)


def onboarding_status_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return onboarding_status_counts(onboarding_status_job(spark, source_dir))


def onboarding_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return onboarding_gaps(ErpCrmModels(spark, source_dir).master)


def unlinked_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return unlinked_exposure(t.crm_accounts, t.crm_opportunities)


def account_variance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return account_variance(t.crm_accounts, t.crm_opportunities, t.erp_order_headers)


def cross_system_health_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return health_scorecard(unlinked_exposure(t.crm_accounts, t.crm_opportunities),
                            account_variance(t.crm_accounts, t.crm_opportunities, t.erp_order_headers))


def crm_link_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return crm_link_anomalies(t.crm_accounts, t.erp_customers)


def silver_data_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ErpCrmModels(spark, source_dir)
    return silver_data_tests(m.master, m.lines, m.opps, m.c360(), m.summary())


def relationship_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return relationship_tests(t.erp_customers, t.erp_companies, t.erp_materials, t.erp_order_headers,
                              t.erp_order_items, t.crm_accounts, t.crm_opportunities)


def header_line_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return header_line_consistency(t.erp_order_headers, t.erp_order_items)
