"""The label model on held-out tickets, and the evaluation functions on small worked examples."""

import datetime as dt
import tempfile

import pytest

from ledgerline.plans import classification, deliveries, intake, plant
from ledgerline.plans.classification import  PandasModel
from ledgerline.sources.tables import SCHEMAS


# Worked example: four tickets, a model that knows all but one field and one that guesses.
LABELS = ("Paints", "Delivery", "P1-Critical", "Enterprise", True)
T0 = dt.datetime(2026, 3, 1)


def predictions(spark):
    fields = "struct<division: string, issue_type: string, priority: string, customer_segment: string, sla_flag: boolean>"
    other = ("Tapes", "Delivery", "P4-Low", None, False)
    rows = [("t1", T0, "good", LABELS, LABELS), ("t2", T0, "good", LABELS, (*LABELS[:4], False)),
            ("t3", T0, "good", other, other), ("t4", T0, "good", other, other),
            ("t1", T0, "poor", LABELS, other), ("t2", T0, "poor", LABELS, LABELS),
            ("t3", T0, "poor", other, LABELS), ("t4", T0, "poor", other, None)]
    return spark.createDataFrame(rows, f"ticket_id string, received_at timestamp_ntz, model_name string, expected {fields}, predicted {fields}")


def test_material_readiness_and_shortages(spark):
    day = dt.date(2026, 3, 10)
    orders = spark.createDataFrame([("w1", "Tape", "Line 1", day, "Available"), ("w2", "Tape", "Line 1", day + dt.timedelta(days=5), None),
                                    ("w3", "Glue", "Line 2", day, "Shortage"), ("w4", "Glue", "Line 1", day + dt.timedelta(days=6), "Partial")],
                                   "wo_id string, product_name string, production_line string, due_date date, material_status string")
    materials = spark.createDataFrame([("resin", "w3", 5, "High", day), ("film", "w1", 0, "None", None)],
                                      "material_name string, affected_wo string, qty_short long, impact_severity string, expected_resolution date")
    ready = deliveries.material_readiness(orders, materials, day, ("Line 1",)).first()
    assert tuple(ready) == (2, 1, 50.0, 1)
    short = deliveries.material_shortages(materials, orders).collect()
    assert sorted((r.kind, r.item, r.wo_id) for r in short) == [
        ("material_short", "resin", "w3"), ("work_order_waiting", "Glue", "w3"), ("work_order_waiting", "Glue", "w4"), ("work_order_waiting", "Tape", "w2")]


def test_downtime_regression_finds_a_linear_rule(spark):
    factors = [(i % 7 / 10, i % 5 / 10, i % 3 / 10, i) for i in range(400)]
    runs = spark.createDataFrame([(a, p, q, round(600 - 400 * a - 100 * p), i) for a, p, q, i in factors],
                                 "availability_pct double, performance_pct double, quality_pct double, downtime_minutes long, run int")
    result, _ = plant.downtime_regression(runs)
    r = result.first()
    assert abs(r.coef_availability + 400) < 1 and abs(r.coef_performance + 100) < 1 and abs(r.intercept - 600) < 1 and r.r2 > 0.999
    assert r.train_rows + r.test_rows == 400 and 40 < r.test_rows < 130


def test_label_counts_and_error_summary(spark):
    label = "struct<division: string, issue_type: string, priority: string, customer_segment: string, sla_flag: boolean>"
    tickets = spark.createDataFrame([("a", T0, LABELS), ("b", T0, LABELS), ("c", T0, None), ("d", T0, (None,) * 5)],
                                    f"ticket_id string, received_at timestamp_ntz, expected_output {label}")
    assert [tuple(r) for r in classification.label_counts(tickets).collect()] == [("P1-Critical", 2), (None, 1)]
    feed = spark.createDataFrame([(0, T0, "x", "A", "2026-01-01", "1", "1", None), (1, T0, "y", "A", "2026-01-01", "1", "1", None),
                                  (1, T0, "1", None, "2026-01-01", "1", "1", None), (1, T0, "1", "A", "2026-01-01", "1", "1", None)], SCHEMAS["order_intake"])
    rows = {(r.error_code, r.error_column): (r.rejected_rows, r.batches, r.example_value) for r in intake.error_summary(intake.quarantine(feed)).collect()}
    assert rows == {("CAST", "order_id"): (2, 2, "x"), ("NOT_NULL", "customer_name"): (1, 1, None)}
