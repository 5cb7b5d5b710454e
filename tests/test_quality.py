import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quality import ColumnSpec, Rule, TableContract, rule_report, split_by_rules, typed_load
from ledgerline.plans import intake

FEED_DDL = ("batch_id bigint, loaded_at timestamp_ntz, order_id string, customer_name string, order_date string, "
            "total_amount string, quantity string, status string")
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def test_mixed_insert_lands_good_rows_and_logs_the_rest(spark):
    rows = [
        (0, T0, "1", "Acme", "2026-01-02", "10.50", "2", "PENDING"),
        (0, T0, "2", None, "2026-01-02", "11.00", "1", "PENDING"),         # null name
        (0, T0, "3", "Beta", "2026-01-02", "N/A", "1", "PENDING"),         # not a number
        (0, T0, " 4 ", "Gamma", "2026-01-03", "1e3", "+7", "SHIPPED"),     # spaces, exponent, sign
        (0, T0, "5", "Delta", "2026-02-30", "5.00", "1", "PENDING"),       # impossible date
        (0, T0, "6", "Épsilon 漢字", "2026-01-04", "-12.345", "0", None),   # negative, rounds half up
        (0, T0, "7", "x" * 51, "2026-01-04", "1", "1", "PENDING"),          # name too long
        (0, T0, "8", "Eta", "2026-01-04", "1", "1.5", "PENDING"),           # decimal quantity
        (0, T0, "99999999999999999999", "Theta", "2026-01-04", "1", "1", "PENDING"),  # beyond 64 bits
        (0, T0, "10", "Iota", "2026-1-4", "1", "1", "PENDING"),             # not yyyy-MM-dd
        (0, T0, "11", "Kappa", "2026-01-04", "123456789.999", "1", "PENDING"),  # does not fit 10,2
    ]
    out = {r.raw_order_id: r for r in intake.quarantine(feed(spark, rows)).collect()}
    assert len(out) == len(rows)
    accepted = {k for k, r in out.items() if r.accepted}
    assert accepted == {"1", " 4 ", "6"}
    assert (out["2"].error_code, out["2"].error_column) == ("NOT_NULL", "customer_name")
    assert (out["3"].error_code, out["3"].error_column) == ("CAST", "total_amount")
    assert (out["5"].error_code, out["5"].error_column) == ("CAST", "order_date")
    assert (out["7"].error_code, out["7"].error_column) == ("LENGTH", "customer_name")
    assert (out["8"].error_code, out["8"].error_column) == ("CAST", "quantity")
    assert (out["99999999999999999999"].error_code, out["99999999999999999999"].error_column) == ("CAST", "order_id")
    assert out["10"].error_code == "CAST"
    assert out["11"].error_code == "CAST"
    assert out[" 4 "].order_id == 4 and out[" 4 "].total_amount == Decimal("1000.00") and out[" 4 "].quantity == 7
    assert out["6"].total_amount == Decimal("-12.35") and out["6"].status is None
    assert all(r.order_id is None for r in out.values() if not r.accepted)


def test_repair_recovers_only_rows_whose_sole_fault_was_a_null_name(spark):
    rows = [(0, T0, "2", None, "2026-01-02", "11.00", "1", "PENDING"),
            (0, T0, "3", None, "bad", "11.00", "1", "PENDING"),
            (0, T0, "5", "Delta", "2026-02-30", "5.00", "1", "PENDING")]
    checked = intake.quarantine(feed(spark, rows))
    rejected = checked.filter(~F.col("accepted")).select(*intake.FEED_KEYS, *intake.RAW_COLUMNS)
    repaired = {r.raw_order_id: r for r in intake.repair(rejected).collect()}
    assert repaired["2"].recovered and repaired["2"].customer_name == "UNKNOWN"
    assert not repaired["3"].recovered and repaired["3"].error_column == "order_date"
    assert not repaired["5"].recovered
    # a second repair pass over what is left recovers nothing
    left = intake.repair(intake.repair(rejected).filter(~F.col("recovered"))
                         .select(*intake.FEED_KEYS, *intake.RAW_COLUMNS))
    assert left.filter("recovered").count() == 0


def test_strict_load_rejects_a_whole_batch_for_one_bad_row(spark):
    rows = [(1, T0, "1", "A", "2026-01-02", "1", "1", "PENDING"),
            (1, T0 + dt.timedelta(seconds=1), "2", "B", "bad", "1", "1", "PENDING"),
            (2, T0, "3", "C", "2026-01-02", "1", "1", "PENDING")]
    checked = intake.quarantine(feed(spark, rows))
    batches = {r.batch_id: r for r in intake.strict_batches(checked).collect()}
    assert not batches[1].loaded and batches[1].failed_rows == 1 and batches[1].first_error_code == "CAST"
    assert batches[2].loaded and batches[2].first_error_code is None
    landed = intake.strict_landed_rows(checked, intake.strict_batches(checked))
    assert [r.order_id for r in landed.collect()] == [3]


def upsert_rows():
    return [
        (0, T0, "1", "A", "2026-01-01", "10.00", "1", "PENDING"),
        (0, T0, "1", "A", "2026-01-01", "10.00", "1", "PENDING"),     # identical replay counts once
        (0, T0, "2", "B", "2026-01-01", "20.00", "2", "PENDING"),
        (1, T0, "1", "A2", "2026-01-05", "11.00", "9", "SHIPPED"),    # update: only amount and status
        (1, T0, "3", "C", "2026-01-02", "30.00", "3", "PENDING"),
        (1, T0, "3", "C", "2026-01-02", "31.00", "3", "PENDING"),     # duplicate key in one batch
        (2, T0, "3", "C", "2026-01-02", "32.00", "3", "CONFIRMED"),
        (2, T0, "2", "B", "2026-01-01", "bad", "2", "DELIVERED"),     # invalid, logged
    ]


def test_upsert_applies_batches_in_order(spark):
    checked = intake.quarantine(feed(spark, upsert_rows()))
    applicable, duplicates = intake.batch_candidates(checked)
    state = {r.order_id: r for r in intake.upsert_state(applicable).collect()}
    assert duplicates.count() == 2
    assert (state[1].customer_name, state[1].quantity, state[1].total_amount, state[1].status) == \
        ("A", 1, Decimal("11.00"), "SHIPPED")
    assert (state[1].first_batch_id, state[1].last_batch_id) == (0, 1)
    assert (state[2].status, state[2].last_batch_id) == ("PENDING", 0)
    assert (state[3].total_amount, state[3].first_batch_id) == (Decimal("32.00"), 2)


def test_folding_batches_equals_the_aggregate_and_replays_change_nothing(spark):
    checked = intake.quarantine(feed(spark, upsert_rows()))
    applicable, _ = intake.batch_candidates(checked)
    expected = intake.upsert_state(applicable)
    state = intake.empty_orders_state(spark)
    for b in (0, 1, 2):
        state = intake.apply_batch(state, applicable.filter(F.col("batch_id") == b))
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0
    replayed = intake.apply_batch(state, applicable.filter(F.col("batch_id") == 1))
    assert replayed.exceptAll(expected).count() == 0
    merged = intake.merge_batches(intake.merge_batches(intake.empty_orders_state(spark), applicable), applicable)
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_logged_update_keeps_old_values_of_failing_rows(spark):
    orders = spark.createDataFrame(
        [(1, Decimal("10.00"), 0, "PENDING"), (2, Decimal("10.00"), 2, "PENDING"), (3, Decimal("-5.00"), 1, "PENDING")],
        "order_id bigint, total_amount decimal(10,2), quantity bigint, status string")
    out = {r.order_id: r for r in intake.update_logged(
        orders, {"total_amount": "try_divide(total_amount, quantity)"},
        rules=(Rule("amount_nonnegative", "total_amount >= 0"),)).collect()}
    assert out[1].update_status == "FAILED" and out[1].total_amount == Decimal("10.00")
    assert out[2].update_status == "UPDATED" and out[2].total_amount == Decimal("5.00")
    assert out[3].update_status == "FAILED" and out[3].update_error == "CHECK amount_nonnegative"


def test_rules_break_only_on_false_and_contracts_are_immutable(spark):
    contract = TableContract("products", rules=(Rule("price_positive", "unit_price > 0"),
                                                Rule("status_known", "status IN ('ACTIVE', 'DRAFT')")))
    df = spark.createDataFrame([(None, None), (5.0, "ACTIVE"), (-1.0, "GONE")], "unit_price double, status string")
    report = {r.rule_name: r for r in rule_report(df, contract).collect()}
    assert report["price_positive"].violations == 1 and report["status_known"].violations == 1
    assert report["price_positive"].checked_rows == 3
    clean, bad = split_by_rules(df, contract)
    assert clean.count() == 2 and bad.first().broken_rules == ["price_positive", "status_known"]
    bigger = contract.add_rule(Rule("price_cap", "unit_price < 100"))
    assert len(contract.rules) == 2 and len(bigger.rules) == 3
    assert [r.rule_name for r in bigger.drop_rule("status_known").describe(spark).collect()] == \
        ["price_positive", "price_cap"]
    with pytest.raises(ValueError):
        contract.add_rule(Rule("price_positive", "unit_price > 1"))


def test_typed_load_applies_check_rules_after_types(spark):
    contract = TableContract("shipments", columns=(ColumnSpec("weight_kg", "decimal(8,2)"),
                                                   ColumnSpec("priority", "string")),
                             rules=(Rule("weight_positive", "weight_kg > 0"),))
    df = spark.createDataFrame([("1.5", "LOW"), ("-2", "HIGH"), (None, "LOW")], "weight_kg string, priority string")
    out = typed_load(df, contract).collect()
    assert [r.accepted for r in out] == [True, False, True]
    assert (out[1].error_code, out[1].error_column) == ("CHECK", "weight_positive")
