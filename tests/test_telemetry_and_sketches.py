import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans import erp_analytics as A
from ledgerline.sources.tables import Tables

TS = dt.datetime(2024, 1, 1)


def test_sketch_error_bounds(spark, sf_mid):
    t = Tables(spark, sf_mid)
    approx = A.approx_customers_per_material(t.erp_order_headers, t.erp_order_items)
    lines = t.erp_order_items.distinct().join(t.erp_order_headers.distinct(), "order_number")
    exact = lines.groupBy("material_number").agg(F.count_distinct("customer_number").alias("exact"))
    err = approx.join(exact, "material_number").select(
        (F.abs(F.col("approx_customers") - F.col("exact")) / F.col("exact")).alias("e"))
    assert err.filter("e > 0.10").count() == 0
    assert err.filter("e > 0.05").count() <= 0.01 * err.count()
    heavy = {r.material_number for r in A.approx_heavy_materials(t.erp_order_items).collect()}
    total = t.erp_order_items.count()
    shares = t.erp_order_items.groupBy("material_number").count().collect()
    assert {r.material_number for r in shares if r["count"] >= 0.01 * total} <= heavy
    assert not {r.material_number for r in shares if r["count"] < 0.009 * total} & heavy


def test_quantiles_are_actual_values_near_the_exact_rank(spark, sf_mid):
    h = Tables(spark, sf_mid).erp_order_headers
    q = {r.company_code: r for r in A.approx_order_value_quantiles(h).collect()}
    values = {}
    for r in h.distinct().filter("net_value is not null").select("company_code", "net_value").collect():
        values.setdefault(r.company_code, []).append(r.net_value)
    for code, vals in values.items():
        vals.sort()
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            got = getattr(q[code], name)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            exact = -(-int(p * 1000) * len(vals) // 1000)
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * len(vals))


def test_customers_without_a_material_are_counted(spark):
    from ledgerline.plans.erp_analytics import approx_customers_per_material
    from ledgerline.sources.tables import SCHEMAS

    headers = spark.createDataFrame([(o, None, c, None, None, None, "OR", None) for o, c in (("1", "a"), ("2", "b"), ("3", None))],
                                    SCHEMAS["erp_order_headers"])
    items = spark.createDataFrame([(o, "000010", m, None, None, None, None, None) for o, m in (("1", None), ("2", None), ("3", "m"))],
                                  SCHEMAS["erp_order_items"])
    found = {r["material_number"]: r["approx_customers"] for r in approx_customers_per_material(headers, items).collect()}
    assert found == {None: 2, "m": 0}
