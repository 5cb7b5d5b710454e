"""Plant operations: governed production and issue metrics, OEE dashboards and issue views.

OEE of a set of runs is the mean of the per-run product availability x performance x quality
(runs with a missing factor are skipped), not the product of the three means. Values are used
as stored; repeated rows count each time. Date windows are relative to an ``as_of`` argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import hours_crossed, week_start
from ledgerline.operators.metrics import Dimension, Metric, MetricModel, Table
from ledgerline.operators.quality import Rule, TableContract, rule_report, split_by_rules
from ledgerline.operators.relational import broadcast_if_small
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Tables

AS_OF = dt.date(2026, 6, 30)
AS_OF_TS = dt.datetime(2026, 6, 30, 23, 59, 59)
OEE_TARGET_PCT = 85.0
DAILY_UNIT_TARGET = 150
# Severity (exact text) to sort rank; anything else ranks 4.
SEVERITY_RANKS = {"High": 1, "Medium": 2, "Low": 3}
OPEN = "Open"


def run_oee() -> Column:
    return F.col("availability_pct") * F.col("performance_pct") * F.col("quality_pct")


def oee_pct(rounded: bool = True) -> Column:
    value = F.avg(run_oee()) * 100
    return F.round(value, 1) if rounded else value


def since(df: DataFrame, as_of: dt.date, days: int, col: str = "production_date") -> DataFrame:
    """Rows on or after ``as_of - days`` (no upper bound)."""
    return df.filter(F.col(col) >= F.lit(as_of - dt.timedelta(days=days)))


# --------------------------------------------------------------------------- governed metrics

def manufacturing_model() -> MetricModel:
    """Production, issue and work-order metrics; the three tables are unrelated facts."""
    return MetricModel(
        name="manufacturing",
        tables=[Table("production", (), "one row per production run"),
                Table("issues", ("issue_id",), "one row per plant issue")],
        dimensions=[
            Dimension("plant_id", "production", "production.plant_id"),
            Dimension("plant_name", "production", "production.plant_name"),
            Dimension("line_name", "production", "production.line_name"),
            Dimension("product_name", "production", "production.product_name"),
            Dimension("shift_name", "production", "production.shift_name"),
            Dimension("production_date", "production", "production.production_date"),
            Dimension("issue_plant_id", "issues", "issues.plant_id"),
            Dimension("production_line", "issues", "issues.production_line"),
            Dimension("severity", "issues", "issues.severity"),
        ],
        metrics=[
            Metric("oee", "production",
                   "avg(production.availability_pct * production.performance_pct * production.quality_pct)"),
            Metric("availability", "production", "avg(production.availability_pct)"),
            Metric("performance", "production", "avg(production.performance_pct)"),
            Metric("quality", "production", "avg(production.quality_pct)"),
            Metric("throughput", "production", "sum(production.good_units_produced)", cast="bigint"),
            Metric("scrap_rate", "production",
                   "try_divide(sum(production.scrapped_units), sum(production.total_units_produced)) * 100",
                   cast="double"),
            Metric("total_downtime_minutes", "production", "sum(production.downtime_minutes)", cast="bigint"),
            Metric("issue_count", "issues", "count(1)", fill=0, cast="bigint"),
            Metric("open_issue_count", "issues", "count_if(issues.status = 'Open')", fill=0, cast="bigint"),
            Metric("avg_resolution_hours", "issues",
                   "avg(CASE WHEN issues.resolved_at IS NOT NULL THEN timestampdiff(HOUR, "
                   "date_trunc('HOUR', issues.created_at), date_trunc('HOUR', issues.resolved_at)) END)",
                   cast="double"),
        ],
    )


PRODUCTION_METRICS = ("oee", "availability", "performance", "quality", "throughput", "scrap_rate",
                      "total_downtime_minutes")


def manufacturing_metrics(production: DataFrame, dimensions=("plant_id", "line_name"),
                          where: str | None = None) -> DataFrame:
    model = manufacturing_model().bind({"production": production})
    return model.query(list(dimensions), list(PRODUCTION_METRICS), where=where)


def issue_metrics(issues: DataFrame) -> DataFrame:
    model = manufacturing_model().bind({"issues": issues})
    out = model.query(["issue_plant_id", "production_line"],
                      ["issue_count", "open_issue_count", "avg_resolution_hours"])
    return out.withColumnRenamed("issue_plant_id", "plant_id")


def production_dimension_values(production: DataFrame) -> DataFrame:
    model = manufacturing_model().bind({"production": production})
    return model.query(["plant_id", "plant_name", "line_name"]).orderBy("plant_id", "line_name")


# --------------------------------------------------------------------------- dashboards

def oee_by_line(production: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return (since(production, as_of, 7).groupBy("plant_id", "line_name")
            .agg(oee_pct().alias("oee_pct"),
                 F.sum("good_units_produced").cast("bigint").alias("weekly_throughput"),
                 F.sum("downtime_minutes").cast("bigint").alias("total_downtime_min"))
            .orderBy("plant_id", F.col("oee_pct").asc_nulls_first(), "line_name"))


def oee_trend(production: DataFrame, as_of: dt.date = AS_OF, weeks: int = 8,
              target: float = OEE_TARGET_PCT) -> DataFrame:
    return (since(production, as_of, 7 * weeks)
            .groupBy("plant_id", week_start("production_date").alias("week_start"))
            .agg(oee_pct().alias("oee_pct"))
            .withColumn("below_target", F.col("oee_pct") < F.lit(target)))


def oee_breakdown(production: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return (since(production, as_of, 7).groupBy("plant_id")
            .agg(F.round(F.avg("availability_pct") * 100, 1).alias("avg_availability"),
                 F.round(F.avg("performance_pct") * 100, 1).alias("avg_performance"),
                 F.round(F.avg("quality_pct") * 100, 1).alias("avg_quality"),
                 oee_pct().alias("oee")))


def kpi_deltas(production: DataFrame, issues: DataFrame) -> DataFrame:
    """Latest week against the week before, per plant, with D = the plant's latest date."""
    latest = production.groupBy("plant_id").agg(F.max("production_date").alias("latest_date"))
    rows = production.join(broadcast_if_small(latest), "plant_id")
    age = F.datediff(F.col("latest_date"), F.col("production_date"))
    cur, prev = (age >= 0) & (age <= 6), (age >= 7) & (age <= 13)

    def window_oee(cond):
        return F.avg(F.when(cond, run_oee() * 100))

    def daily_units(cond):
        days = F.count_distinct(F.when(cond, F.col("production_date")))
        units = F.sum(F.when(cond, F.col("good_units_produced")))
        return F.coalesce(F.floor(F.try_divide(units.cast("double"), days.cast("double"))), F.lit(0)).cast("bigint")

    agg = rows.groupBy("plant_id", "latest_date").agg(
        window_oee(cur).alias("oee_current"), window_oee(prev).alias("oee_previous"),
        F.count_if(prev).alias("_prev_rows"),
        daily_units(cur).alias("throughput_current"), daily_units(prev).alias("throughput_previous"))
    open_issues = (issues.filter(F.col("status") == OPEN).groupBy("plant_id")
                   .agg(F.count(F.lit(1)).alias("open_issues")))
    out = agg.join(open_issues, "plant_id", "left")
    return out.select(
        "plant_id", "latest_date", "oee_current", "oee_previous",
        F.when(F.col("_prev_rows") == 0, F.lit(0.0))
         .otherwise(F.col("oee_current") - F.col("oee_previous")).alias("oee_delta"),
        "throughput_current", "throughput_previous",
        (F.col("throughput_current") - F.col("throughput_previous")).alias("throughput_delta"),
        F.coalesce("open_issues", F.lit(0)).cast("bigint").alias("open_issues"))


def oee_drop_drivers(production: DataFrame) -> DataFrame:
    """Each line's contribution to its plant's weekly OEE change, and the factor that fell most.

    Weeks end at the plant's latest production date. A line's contribution weighs its distance
    from the plant's earlier mean by its share of runs, so a plant's contributions add up to its
    change. Runs lacking a factor and plants without runs in both weeks are left out.
    """
    latest = production.groupBy("plant_id").agg(F.max("production_date").alias("latest_date"))
    rows = production.join(broadcast_if_small(latest), "plant_id").filter(run_oee().isNotNull())
    age = F.datediff("latest_date", "production_date")
    weeks = {"cur": age.between(0, 6), "prev": age.between(7, 13)}
    factors = ("availability", "performance", "quality")
    by_line = rows.filter(age.between(0, 13)).groupBy("plant_id", "line_name").agg(
        *[F.count_if(week).alias(f"{w}_n") for w, week in weeks.items()],
        *[F.sum(F.when(week, run_oee() * 100)).alias(f"{w}_sum") for w, week in weeks.items()],
        *[F.avg(F.when(week, F.col(f"{f}_pct"))).alias(f"{w}_{f}") for w, week in weeks.items() for f in factors])
    plant = Window.partitionBy("plant_id")  # a plant has few lines
    cur_n, prev_n = F.sum("cur_n").over(plant), F.sum("prev_n").over(plant)
    lines = (by_line.withColumn("_cur_runs", cur_n).withColumn("_prev_runs", prev_n)
             .withColumn("_before", F.sum("prev_sum").over(plant) / F.nullif(prev_n, F.lit(0)))
             .filter((F.col("_cur_runs") > 0) & (F.col("_prev_runs") > 0)))

    def weighted(week: str) -> Column:
        distance = F.try_divide(F.col(f"{week}_sum"), F.col(f"{week}_n")) - F.col("_before")
        return F.coalesce(F.col(f"{week}_n") / F.col(f"_{week}_runs") * distance, F.lit(0.0))

    changes = [((F.col(f"cur_{f}") - F.col(f"prev_{f}")) * 100).alias(f"{f}_change") for f in factors]
    out = lines.select("plant_id", "line_name", F.try_divide("cur_sum", "cur_n").alias("oee_current"),
                       F.try_divide("prev_sum", "prev_n").alias("oee_previous"),
                       (weighted("cur") - weighted("prev")).alias("contribution"), *changes)
    lowest = F.least(*[f"{f}_change" for f in factors])
    return out.withColumn("main_factor", F.coalesce(*[F.when(F.col(f"{f}_change") == lowest, F.lit(f)) for f in factors]))


def line_utilization(production: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    util = F.avg("availability_pct") * 100
    out = since(production, as_of, 7).groupBy("plant_id", "line_name").agg(util.alias("utilization_pct"))
    u = F.col("utilization_pct")
    return out.withColumn("band", F.when(u >= 80, "High").when(u >= 60, "Medium").otherwise("Low"))


def daily_vs_target(production: DataFrame, as_of: dt.date = AS_OF, target: int = DAILY_UNIT_TARGET,
                    lines: tuple[str, ...] | None = None) -> DataFrame:
    rows = production.filter(F.col("production_date").between(F.lit(as_of - dt.timedelta(days=13)), F.lit(as_of)))
    if lines:
        rows = rows.filter(F.col("line_name").isin(*lines))
    out = rows.groupBy("plant_id", "line_name", "production_date").agg(
        F.sum("good_units_produced").cast("bigint").alias("good_units"), oee_pct(False).alias("oee_pct"))
    return (out.withColumn("target", F.lit(target).cast("bigint"))
               .withColumn("meets_target", F.col("good_units") >= F.col("target")))


def severity_rank(col: str = "severity") -> Column:
    rank = F.lit(4)
    for name, r in reversed(list(SEVERITY_RANKS.items())):
        rank = F.when(F.col(col) == name, F.lit(r)).otherwise(rank)
    return rank.cast("int")


def open_issue_ageing(issues: DataFrame, as_of: dt.datetime = AS_OF_TS) -> DataFrame:
    return (issues.filter(F.col("status") == OPEN)
            .select("issue_id", "plant_id", "production_line", "issue_type", "severity",
                    severity_rank().alias("severity_rank"), "description", "created_at",
                    hours_crossed(F.col("created_at"), F.lit(as_of).cast("timestamp_ntz")).alias("hours_open"))
            .orderBy("plant_id", "severity_rank", "created_at", "issue_id"))


def recent_issue_log(issues: DataFrame, as_of: dt.datetime = AS_OF_TS, days: int = 7) -> DataFrame:
    lo = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    return issues.filter(F.col("created_at") >= lo).orderBy(F.col("created_at").desc(), "issue_id")


def open_issues_by_severity(issues: DataFrame) -> DataFrame:
    return (issues.filter(F.col("status") == OPEN).groupBy("plant_id", "severity")
            .agg(F.count(F.lit(1)).alias("open_count")))


def throughput_vs_average(production: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly good units per line against the mean of the ``weeks`` calendar weeks before it.
    The window runs over the small weekly aggregate (one row per line and week)."""
    weekly = (production.groupBy("plant_id", "line_name", week_start("production_date").alias("week_start"))
              .agg(F.sum("good_units_produced").cast("bigint").alias("throughput")))
    week_no = F.floor(F.unix_date("week_start") / 7)
    w = (Window.partitionBy("plant_id", "line_name").orderBy(week_no)
         .rangeBetween(-weeks, -1))
    out = weekly.withColumn("avg_prev4", F.avg("throughput").over(w).cast("double"))
    return out.withColumn("ratio", F.try_divide(F.col("throughput").cast("double"), F.col("avg_prev4")))


# --------------------------------------------------------------------------- rules and row policy

PRODUCTION_CONTRACT = TableContract(
    "production",
    rules=(
        Rule("availability_range", "availability_pct BETWEEN 0 AND 1"),
        Rule("performance_range", "performance_pct BETWEEN 0 AND 1"),
        Rule("quality_range", "quality_pct BETWEEN 0 AND 1"),
        Rule("units_balance", "good_units_produced + scrapped_units = total_units_produced"),
        Rule("units_nonnegative", "good_units_produced >= 0 AND scrapped_units >= 0 AND total_units_produced >= 0"),
        Rule("downtime_nonnegative", "downtime_minutes >= 0"),
    ),
)


def production_rule_report(production: DataFrame, contract: TableContract = PRODUCTION_CONTRACT) -> DataFrame:
    return rule_report(production, contract)


def row_policy(df: DataFrame, key: str, assignments: DataFrame, user: str, role: str,
               admin_roles: tuple[str, ...] = ("PLANT_ADMIN",)) -> DataFrame:
    """Rows an extract for ``user`` may hold: all rows for an admin role, else rows whose ``key``
    is assigned to the user (exact match); no assignment means no rows. Not a security boundary."""
    if role in admin_roles:
        return df
    mine = assignments.filter(F.col("user_email") == F.lit(user)).select(F.col("plant_id").alias("_key")).distinct()
    return df.join(F.broadcast(mine), df[key] == mine["_key"], "left_semi")


# --------------------------------------------------------------------------- jobs

def manufacturing_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return manufacturing_metrics(Tables(spark, source_dir).production)


def issue_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_metrics(Tables(spark, source_dir).plant_issues)


def production_dimension_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return production_dimension_values(Tables(spark, source_dir).production)


def oee_by_line_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oee_by_line(Tables(spark, source_dir).production)


def oee_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oee_trend(Tables(spark, source_dir).production)


def oee_breakdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oee_breakdown(Tables(spark, source_dir).production)


def kpi_deltas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return kpi_deltas(t.production, t.plant_issues)


def oee_drop_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return oee_drop_drivers(Tables(spark, source_dir).production)


def line_utilization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_utilization(Tables(spark, source_dir).production)


def daily_vs_target_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_vs_target(Tables(spark, source_dir).production)


def open_issue_ageing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_issue_ageing(Tables(spark, source_dir).plant_issues)


def recent_issue_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_issue_log(Tables(spark, source_dir).plant_issues)


def open_issues_by_severity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_issues_by_severity(Tables(spark, source_dir).plant_issues)


def throughput_vs_average_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return throughput_vs_average(Tables(spark, source_dir).production)


def production_constraint_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule report; passing rows go to the clean table, violating rows with their broken rules to quarantine."""
    production = Tables(spark, source_dir).production
    store = TableStore(spark, "plant")
    clean, bad = split_by_rules(production, PRODUCTION_CONTRACT)
    store.write(clean, "production_clean")
    store.write(bad, "production_quarantine")
    return production_rule_report(production)


PLANNER_ASSIGNMENTS = (("planner.a@example.invalid", "P000-1"), ("planner.a@example.invalid", "P000-3"))


def production_row_policy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    assignments = spark.createDataFrame(list(PLANNER_ASSIGNMENTS), "user_email string, plant_id string")
    production = Tables(spark, source_dir).production
    return row_policy(production, "plant_id", assignments, "planner.a@example.invalid", "PLANNER")


# --------------------------------------------------------------------------- downtime regression

FACTORS = ("availability_pct", "performance_pct", "quality_pct")
TEST_BUCKETS = 5  # rows whose hash falls in bucket 0 of 5 are the 20 percent test set


def downtime_regression(production: DataFrame):
    """Least squares of downtime on the three OEE factors, fit on 80 percent of usable runs and
    scored on the rest. Returns (one-row result, fitted model)."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    cols = [*FACTORS, "downtime_minutes"]
    usable = production.distinct()
    for c in cols:
        usable = usable.filter(F.col(c).isNotNull())
    for c in FACTORS:
        usable = usable.filter(F.col(c).between(0, 1))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in production.columns]), F.lit(TEST_BUCKETS))
    rows = VectorAssembler(inputCols=list(FACTORS), outputCol="features").transform(
        usable.withColumn("_test", bucket == 0).withColumn("label", F.col("downtime_minutes").cast("double")))
    train, test = rows.filter(~F.col("_test")), rows.filter(F.col("_test"))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal",
                             fitIntercept=True).fit(train)
    scored = model.transform(test)
    mse = RegressionEvaluator(labelCol="label", metricName="mse").evaluate(scored)
    r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(scored)
    coef = [float(x) for x in model.coefficients]
    counts = rows.agg(F.count_if(~F.col("_test")).alias("train_rows"), F.count_if(F.col("_test")).alias("test_rows"))
    result = counts.select(F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
                           F.lit(coef[0]).alias("coef_availability"), F.lit(coef[1]).alias("coef_performance"),
                           F.lit(coef[2]).alias("coef_quality"), F.lit(float(model.intercept)).alias("intercept"),
                           F.lit(mse).alias("mse"), F.lit(r2).alias("r2"))
    return result, model


def downtime_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit, store the model and append the run's metrics to the regression log."""
    store = TableStore(spark, "plant")
    result, model = downtime_regression(Tables(spark, source_dir).production)
    model.write().save(f"{store.path('downtime_model')}/{TableStore._stamp('v=')}")
    logged = store.write(result.withColumn("logged_at", F.current_timestamp()), "downtime_regression_run")
    store.append(logged, "downtime_regression_log")
    return logged.drop("logged_at")
