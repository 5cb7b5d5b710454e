import datetime as dt
from decimal import Decimal

from ledgerline.plans import erp_crm as E
from ledgerline.sources.tables import SCHEMAS

D = Decimal


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def summary_rows(spark, rows):
    ddl = ("customer_number string, revenue_month date, erp_order_revenue decimal(35,5), "
           "crm_closed_revenue decimal(28,2), revenue_variance decimal(36,5), data_source string")
    return spark.createDataFrame(rows, ddl)


def test_variance_percent_rules(spark):
    m = dt.date(2026, 3, 1)
    rows = [("a", m, D("0"), D("0"), D("0"), "Both Systems"),
            ("b", m, D("0"), D("50"), D("-50"), "CRM Only"),
            ("c", m, D("100"), D("90"), D("10"), "Both Systems"),      # exactly 10 percent: not flagged
            ("d", m, D("135000"), D("118000"), D("17000"), "Both Systems"),
            ("e", m, D("-100"), D("0"), D("-100"), "ERP Only"),         # negative ERP total
            ("f", dt.date(2025, 12, 1), D("1"), D("0"), D("1"), "ERP Only")]  # outside the range
    out = {r.customer_number: r for r in E.reconcile(summary_rows(spark, rows)).collect()}
    assert "f" not in out
    assert (out["a"].variance_pct, out["a"].is_flagged) == (0.0, False)
    assert (out["b"].variance_pct, out["b"].is_flagged) == (100.0, True)
    assert (out["c"].variance_pct, out["c"].is_flagged) == (10.0, False)
    assert (out["d"].variance_pct, out["d"].is_flagged) == (12.6, True)
    assert out["e"].variance_pct == -100.0 and not out["e"].is_flagged


def test_reconciliation_summary_counts_customers_once(spark):
    m1, m2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    rows = [("a", m1, D("100"), D("100"), D("0"), "Both Systems"),
            ("a", m2, D("100"), D("50"), D("50"), "Both Systems"),
            ("b", m1, D("10"), D("0"), D("10"), "ERP Only")]
    s = E.reconciliation_summary(E.reconcile(summary_rows(spark, rows))).first()
    assert (s.customers_analysed, s.customers_flagged, s.customers_matched, s.customers_one_system) == (2, 2, 0, 1)
    assert s.unreconciled_amount == D("60") and s.match_rate == 0.0


def test_company_by_country_doubles_customers(spark):
    customers = frame(spark, "erp_customers", [("0000000001", "A", None, "US", "x", "y", "1", "MACH", "ZDOM"),
                                               ("0000000002", "B ", None, "FR", "x", "y", "2", "XXXX", None)])
    countries = frame(spark, "erp_countries", [("E", "US", "United States"), ("D", "FR", "Frankreich")])
    companies = frame(spark, "erp_companies", [("1000", "US One", "USD", "US"), ("1100", "US Two", "USD", "US")])
    accounts = frame(spark, "crm_accounts", [("001", "A", "0000000001", "Mach", "USA", D("5"), "o", dt.date(2024, 1, 1))])
    out = E.customer_master(customers, countries, companies, accounts).collect()
    us = [r for r in out if r.customer_number == "0000000001"]
    fr = [r for r in out if r.customer_number == "0000000002"]
    assert len(us) == 2 and all(r.is_linked and r.industry_sector_name == "Machinery" for r in us)
    assert len(fr) == 1 and fr[0].country_name is None and fr[0].company_code is None
    assert fr[0].industry_sector_name == "XXXX" and fr[0].customer_type == "Other" and not fr[0].is_linked


def test_link_anomaly_kinds(spark):
    customers = frame(spark, "erp_customers", [(f"00000001{i:02d}", f"C{i}", None, "US", None, None, None, None, None)
                                               for i in range(5)])
    links = [("a1", None), ("a2", ""), ("a3", " 0000000100 "), ("a4", "101"), ("a5", "9999999999"),
             ("a6", "0000000102"), ("a7", "0000000102"), ("a8", "0000000103")]
    accounts = frame(spark, "crm_accounts", [(i, f"n{i}", l, None, None, None, None, dt.date(2024, 1, 1)) for i, l in links])
    out = {r.account_id: (r.issue, r.repaired_customer_number) for r in E.crm_link_anomalies(accounts, customers).collect()}
    assert out == {"a1": ("NULL", None), "a2": ("EMPTY", None), "a3": ("PADDED", "0000000100"),
                   "a4": ("MISSING_ZEROS", "0000000101"), "a5": ("NO_SUCH_CUSTOMER", None),
                   "a6": ("SHARED", "0000000102"), "a7": ("SHARED", "0000000102")}


def test_account_variance_flags(spark):
    accounts = frame(spark, "crm_accounts", [
        ("x1", "One", "0000000001", "i", "c", None, "o", dt.date(2024, 1, 1)),
        ("x2", "Two", "0000000002", "i", "c", None, "o", dt.date(2024, 1, 1)),
        ("x3", "Three", "0000000003", "i", "c", None, "o", dt.date(2024, 1, 1))])
    won = [("o1", "d", "x1", D("115000"), "Closed Won", None, None, None, dt.date(2024, 1, 1)),
           ("o2", "d", "x2", D("100"), "Closed Won", None, None, None, dt.date(2024, 1, 1)),
           ("o3", "d", "x3", D("100"), "Closed Won", None, None, None, dt.date(2024, 1, 1)),
           ("o3", "d", "x3", D("100"), "Closed Won", None, None, None, dt.date(2024, 1, 1))]  # repeated row
    opps = frame(spark, "crm_opportunities", won)
    headers = frame(spark, "erp_order_headers", [
        ("4000000001", dt.date(2026, 1, 1), "0000000001", "s", "USD", D("118000"), "OR", "1000"),
        ("4000000003", dt.date(2026, 1, 1), "0000000003", "s", "USD", D("50"), "OR", "1000")])
    out = {r.erp_customer_number: r for r in E.account_variance(accounts, opps, headers).collect()}
    assert (out["0000000001"].flag, out["0000000001"].variance_pct) == ("OK", 2.5)
    assert (out["0000000002"].flag, out["0000000002"].variance_pct) == ("NO ERP ORDERS", 100.0)
    assert out["0000000003"].flag == "VARIANCE > 10%" and out["0000000003"].crm_won_deals == 1


def test_model_jobs_write_the_tables_they_return(spark, sf_small):
    from ledgerline.plans import erp_crm
    from ledgerline.sources.store import TableStore

    for name in ("customer_master", "order_lines_enriched", "opportunity_enriched", "customer_360", "revenue_summary"):
        returned = getattr(erp_crm, f"{name}_job")(spark, sf_small)
        stored = TableStore(spark, "erp_crm").read(name)
        assert stored.columns == returned.columns and stored.count() == returned.count() > 0
