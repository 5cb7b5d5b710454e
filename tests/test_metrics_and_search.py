import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.metrics import MetricModel, MetricRequest, UnreachableDimension, answered
from ledgerline.plans import erp_analytics as A
from ledgerline.plans import plant as P
from ledgerline.plans import sales
from ledgerline.plans import supply_chain as S
from ledgerline.sources.tables import Tables


def test_adding_a_metric_of_another_table_changes_nothing(spark, sf_small):
    t = Tables(spark, sf_small)
    model = A.erp_order_model().bind({"headers": t.erp_order_headers.distinct(), "items": t.erp_order_items.distinct()})
    alone = model.query(["customer_number"], ["order_net_value"])
    both = model.query(["customer_number"], ["order_net_value", "line_count"]).select("customer_number",
                                                                                     "order_net_value")
    # groups only the line table has (lines whose order has no header) join with a null header metric
    keys = alone.select(F.col("customer_number").alias("_k"))
    same_groups = both.join(keys, both["customer_number"].eqNullSafe(keys["_k"]), "left_semi")
    assert alone.exceptAll(same_groups).count() == 0 and same_groups.exceptAll(alone).count() == 0
    extra = both.join(keys, both["customer_number"].eqNullSafe(keys["_k"]), "left_anti")
    assert extra.filter(F.col("order_net_value").isNotNull()).count() == 0
    with pytest.raises(UnreachableDimension):
        model.query(["material_number"], ["order_net_value"])


def test_cross_grain_totals_equal_header_totals(spark, sf_small):
    t = Tables(spark, sf_small)
    out = A.order_cross_grain_metrics(t.erp_order_headers, t.erp_order_items)
    total = out.agg(F.sum("order_net_value")).first()[0]
    expected = t.erp_order_headers.distinct().agg(F.sum("net_value")).first()[0]
    assert total == expected


def test_manufacturing_metrics_filter_runs_before_aggregation(spark, sf_small):
    prod = Tables(spark, sf_small).production
    filtered = P.manufacturing_metrics(prod, ("line_name",), where="production.shift_name = 'Night'")
    direct = P.manufacturing_metrics(prod.filter(F.col("shift_name") == "Night"), ("line_name",))
    assert filtered.exceptAll(direct).count() == 0


def brute_force_bm25(docs, queries, k=10):
    tok = lambda s: [w.lower() for w in re.findall(r"[^\W_]+", s or "")]
    dt = {d: Counter(tok(x)) for d, x in docs}
    lens = {d: sum(c.values()) for d, c in dt.items()}
    n, avgdl = len(docs), sum(lens.values()) / len(docs)
    df = Counter(t for c in dt.values() for t in c)
    out = []
    for q, text in queries:
        scores = []
        for d, c in dt.items():
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * c[t] * 2.2
                    / (c[t] + 1.2 * (0.25 + 0.75 * lens[d] / avgdl)) for t in set(tok(text)) if c[t])
            if s > 0:
                scores.append((round(-s, 9), d))
        for rank, (s, d) in enumerate(sorted(scores)[:k], 1):
            out.append((q, rank, d))
    return sorted(out)


def test_supply_chain_model_agrees_with_the_pre_aggregated_metrics(spark, sf_small):
    t = Tables(spark, sf_small)
    frames = {n: t[n] for n in ("lineitem", "orders", "customer", "nation", "region", "part")}
    model = S.supply_chain_model().bind(frames)
    by_model = {r.region: r for r in model.query(["region"], ["revenue", "line_count", "avg_days_to_ship"]).collect()}
    direct = S.supply_chain_metrics(t.orders, t.lineitem, t.customer, t.nation, t.region)
    for r in direct.groupBy("r_name").agg(F.sum("revenue").alias("rev"), F.sum("line_count").alias("n")).collect():
        assert abs(by_model[r.r_name].revenue - r.rev) <= 1e-6 * abs(r.rev)
        assert by_model[r.r_name].line_count == r.n


def test_read_csv_binds_columns_by_position(spark, tmp_path):
    from ledgerline.sources.files import read_csv

    path = tmp_path / "orders.csv"
    path.write_text('"id","name","on_time"\n"1","Acme, Inc.","True"\n"2","B ""quoted""","False"\n')
    rows = read_csv(spark, str(path), "order_id long, customer string, on_time boolean").collect()
    assert [tuple(r) for r in rows] == [(1, "Acme, Inc.", True), (2, 'B "quoted"', False)]


def test_supply_chain_questions_count_backorders_once_per_order(spark, sf_small):
    t = Tables(spark, sf_small)
    out = S.supply_chain_questions(t.orders, t.lineitem, t.customer, t.nation, t.region, t.part)
    got = out.filter("question = 'backorders'").first().value
    regions = S.order_regions(t.orders, t.customer, t.nation, t.region)
    assert got == regions.filter(F.col("o_orderstatus").isin("O", "P")).select("o_orderkey").distinct().count()
    assert out.filter("question = 'top_5_customers'").count() == 5


def test_best_suppliers_ship_most_on_time(spark, sf_small):
    t = Tables(spark, sf_small)
    out = S.supply_chain_questions(t.orders, t.lineitem, t.customer, t.nation, t.region, t.part)
    found = {r.answer_key: r.value for r in out.filter("question = 'best_suppliers' AND metric = 'on_time_share'").collect()}
    days = F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))
    shares = {str(r.l_suppkey): r.share for r in t.lineitem.join(t.orders, F.expr("l_orderkey = o_orderkey")).groupBy("l_suppkey")
              .agg(F.avg((days <= S.ON_TIME_DAYS).cast("double")).alias("share")).collect()}
    assert len(found) == min(5, len(shares))
    assert sorted(found.values()) == sorted(sorted(shares.values())[-5:])
    assert all(abs(shares[k] - v) < 1e-9 for k, v in found.items())


def test_supply_chain_questions_read_the_lines_once_for_all_sums(spark, sf_small):
    t = Tables(spark, sf_small)
    out = S.supply_chain_questions(t.orders, t.lineitem, t.customer, t.nation, t.region, t.part)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [l_orderkey") == 1


def test_sets_of_dimensions_give_what_single_queries_give(spark):
    # Made-up rows: lines without order or part, keys that repeat in every parent table but one, null dimensions.
    frames = {
        "lineitem": spark.createDataFrame(
            [(1, 1, 7, 2.0, 10.0, 0.5), (1, 2, 8, 1.0, 20.0, None), (2, 9, 7, 3.0, 30.0, 0.0), (3, 1, None, 4.0, 40.0, 0.25), (None, 2, 8, 5.0, 50.0, 0.0)],
            "l_orderkey long, l_partkey long, l_suppkey long, l_quantity double, l_extendedprice double, l_discount double"),
        "orders": spark.createDataFrame([(1, 1, "A"), (2, 2, None), (2, 1, "B")], "o_orderkey long, o_custkey long, o_orderpriority string"),
        "customer": spark.createDataFrame([(1, "ann", 1, "X"), (2, "bob", 2, None), (2, "bob", 1, "Y")],
                                          "c_custkey long, c_name string, c_nationkey int, c_mktsegment string"),
        "nation": spark.createDataFrame([(1, "Peru", 1), (2, "Mali", 5)], "n_nationkey int, n_name string, n_regionkey int"),
        "region": spark.createDataFrame([(1, "AMERICA"), (1, "ASIA"), (None, "none")], "r_regionkey int, r_name string"),
        "part": spark.createDataFrame([(1, "TIN CAN"), (1, "ZINC BOX"), (2, None)], "p_partkey long, p_type string"),
    }
    model = S.supply_chain_model().bind(frames)
    sets, metrics = [("region",), ("category", "order_priority"), ("order_priority",), ("segment",), ("supplier",)], ["revenue", "line_count"]
    together = model.query_sets(sets, metrics)
    for number, dims in enumerate(sets):
        found = together.filter(F.col("set") == number).select(*dims, *metrics).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, model.query(dims, metrics).collect())))
    with pytest.raises(ValueError):
        model.query_sets([("region",), ()], metrics)


def test_model_over_lists_counts_each_table_at_its_own_grain(spark, sf_mid):
    orders = Tables(spark, sf_mid).sales_orders
    wanted = sales.region_metrics(orders)
    found = sales.sales_model(orders).query(["region"], wanted.columns[1:])
    row = lambda r: [round(float(v), 6) if v is not None and not isinstance(v, str) else v for v in r]
    assert sorted(map(repr, map(row, found.collect()))) == sorted(map(repr, map(row, wanted.collect())))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2  # only the results of the three tables are joined


def test_refused_requests_stop_no_other(spark, sf_small):
    model = sales.sales_model(Tables(spark, sf_small).sales_orders)
    requests = [MetricRequest(("warehouse",), ("total_revenue",)), MetricRequest((), ("total_orders",)), MetricRequest(("planet",), ("total_orders",)),
                MetricRequest((), ("total_orders",), "orders.nothing = 1"), MetricRequest(("carrier",), ())]
    answers, refused = answered(model, requests)
    assert [(r.request_id, r.dimension_1, r.metric) for r in answers.collect()] == [(2, None, "total_orders")]
    reasons = {r.request_id: r.reason for r in refused.collect()}
    assert sorted(reasons) == [1, 3, 4, 5] and "shipments" in reasons[1] and "planet" in reasons[3]


def test_yaml_models_may_join_tables_and_reject_unknown_ones(spark):
    text = """
name: small
tables: [{name: sale}, {name: shop, primary_key: [id]}, {name: item, parent: sale, items: items}]
relationships: [{child: sale, parent: shop, keys: [[shop_id, id]]}]
dimensions: [{name: city, table: shop, expr: shop.city}]
metrics: [{name: sold, table: item, expr: sum(item.n)}, {name: sales, table: sale, expr: count(1), fill: 0}]
"""
    sales_rows = spark.createDataFrame([(1, [(1,), (2,), (2,)]), (1, []), (2, [(5,)])], "shop_id int, items array<struct<n: int>>")
    shops = spark.createDataFrame([(1, "Ulm"), (2, "Bonn"), (3, "Trier")], "id int, city string")
    found = MetricModel.from_yaml(text).bind({"sale": sales_rows, "shop": shops}).query(["city"], ["sold", "sales"])
    assert sorted(map(tuple, found.collect())) == [("Bonn", 5, 1), ("Ulm", 3, 2)]
    with pytest.raises(ValueError, match="undefined tables"):
        MetricModel.from_yaml(text.replace("table: shop", "table: shops"))


def test_carriers_and_warehouses_are_compared(spark, sf_small):
    out = S.supply_chain_questions_job(spark, sf_small).filter("question LIKE '%comparison'")
    assert {r.question for r in out.collect()} == {"carrier_comparison", "warehouse_comparison"}
    card = {r.value: r.avg_days_to_ship for r in sales.fulfillment_scorecard(Tables(spark, sf_small).sales_orders).filter("dimension = 'carrier'").collect()}
    got = {r.answer_key: r.value for r in out.filter("question = 'carrier_comparison' AND metric = 'avg_days_to_ship'").collect()}
    assert got == card and len(card) > 2


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
