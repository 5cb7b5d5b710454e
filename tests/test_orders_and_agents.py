import pytest
from pyspark.sql import functions as F
from ledgerline.plans import agents, dashboard, deliveries
from ledgerline.plans.crm_links import company_name_form
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS, Tables


def test_company_names_match_whatever_their_case_and_legal_form(spark):
    names = ["  ACME Widgets, Incorporated", "acme-widgets inc.", "Limited", "Incorporated Acme", "--"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    assert [r[0] for r in df.orderBy("i").select(company_name_form("name")).collect()] == \
        ["acme widgets inc", "acme widgets inc", "ltd", "incorporated acme", ""]


def test_dashboard_rerun_returns_the_same_figures(spark, sf_mid):
    first = sorted(map(tuple, dashboard.refresh(spark, sf_mid).collect()))
    assert first == sorted(map(tuple, dashboard.refresh(spark, sf_mid).collect()))
    plants = Tables(spark, sf_mid).production.select("plant_id").distinct().count()
    assert len(first) == 4 * plants


def test_headline_on_time_share_uses_the_two_latest_weeks(spark):
    day = "date'2026-06-{:02d}'"
    promised = [(1, "true"), (9, "true"), (10, "false"), (29, "false"), (30, "null")]
    items = ", ".join(f"struct({day.format(d)}, {day.format(d)}, {ok}, null)" for d, ok in promised)
    orders = spark.sql(f"SELECT 'W1' wo_id, 'Pump' product_name, 'P1' plant_id, array({items}) deliveries").select(
        "wo_id", "product_name", "plant_id",
        F.col("deliveries").cast("array<struct<promise_date:date,estimated_ship:date,on_time:boolean,risk_reason:string>>").alias("deliveries"))
    production = spark.createDataFrame([], SCHEMAS["production"]).unionByName(
        spark.sql("SELECT date'2026-06-30' production_date, 'P1' plant_id"), allowMissingColumns=True)
    issues = spark.createDataFrame([], SCHEMAS["plant_issues"])
    figures = {r.kpi: r for r in dashboard.headline_figures(production, issues, dashboard.weekly_on_time(orders)).collect()}
    on_time = figures["on_time_delivery"]
    assert (on_time.current_value, on_time.previous_value, on_time.delta, on_time.meets_target) == (0.0, 50.0, -50.0, False)
    assert figures["active_issues"].current_value == 0 and figures["active_issues"].target is None


def test_delivery_views_agree(spark, sf_mid):
    rows = deliveries.deliveries_of(Tables(spark, sf_mid).work_orders)
    late = deliveries.at_risk_deliveries(rows, deliveries.AS_OF).count()
    overall = deliveries.on_time_delivery_job(spark, sf_mid).filter("promise_week is null").first()
    assert overall.total_deliveries == overall.on_time_count + late + rows.filter("on_time is null").count()


def test_every_work_order_is_counted_on_its_line(spark, sf_mid):
    by_line = deliveries.material_availability_by_line_job(spark, sf_mid).agg(F.sum("work_orders")).first()[0]
    assert by_line == Tables(spark, sf_mid).work_orders.count()
    assert by_line == deliveries.work_order_metrics_job(spark, sf_mid).agg(F.sum("order_count")).first()[0]


def test_agent_scores_are_fractions(spark, sf_mid):
    scores = agents.agent_trace_scores_job(spark, sf_mid).cache()
    assert scores.count() == Tables(spark, sf_mid).agent_traces.distinct().count()
    for m in agents.METRICS:
        assert scores.filter((F.col(m) < 0) | (F.col(m) > 1)).count() == 0
    assert scores.filter("consistency < 1").count() > 0


# Made-up traces for the test.
TRACES = [(1, "a", "q1", 1, "yes", ["s", "s"], 5, "success", ("q", ["s"], "yes")),
          (2, "a", "q2", 1, None, None, 5, "error", ("q", None, None)),
          (3, "b", "q9", 1, "no", ["s"], 5, "success", None)]


def test_a_failing_metric_leaves_a_null_score(spark):
    traces = spark.createDataFrame(TRACES, SCHEMAS["agent_traces"])
    by_length = agents.evaluate_traces(traces, lambda trace, truth: len(trace["answer"]) / 3)
    assert {r.trace_id: r.score for r in by_length.collect()} == {1: 1.0, 2: None, 3: None}


def test_evaluating_a_run_again_replaces_only_its_results(spark):
    store = TableStore(spark, "agent_evaluation_rerun")
    traces = spark.createDataFrame(TRACES, SCHEMAS["agent_traces"])
    agents.store_evaluation(store, agents.evaluate_traces(traces))
    agents.store_evaluation(store, agents.evaluate_traces(traces.filter("run_name = 'a'"), lambda trace, truth: 0.5))
    assert {(r.trace_id, r.score) for r in store.read("trace_scores").collect()} == {(1, 0.5), (2, 0.5), (3, None)}
    assert {(r.run_name, r.run_score) for r in store.read("run_scores").collect()} == {("a", 0.5), ("b", None)}


def test_appends_match_columns_by_name_and_refuse_unknown_ones(spark):
    store, schema = TableStore(spark, "append_by_column"), "id int, note string, tier string"
    store.insert(spark.sql("SELECT string(null) note, 1 id"), "t", schema, {"note": F.lit("none"), "tier": F.lit("basic")})
    store.insert(spark.sql("SELECT 2 id"), "t", schema, {"note": F.lit("none")})
    for bad in ("SELECT 3 id, 'x' colour", "SELECT 3 id, 4 id"):
        with pytest.raises(ValueError):
            store.insert(spark.sql(bad), "t", schema)
    assert {tuple(r) for r in store.read_appended("t").collect()} == {(1, None, "basic"), (2, "none", None)}
