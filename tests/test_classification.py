import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.plans import classification as C
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def tickets(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["support_tickets"])


def test_answers_are_held_to_the_allowed_lists(spark):
    good = {"division": "Healthcare", "issue_type": "Sample Request", "priority": "P2-High",
            "priority_reasoning": "x", "routing_queue": "HC-SAMPLE", "product_family": None,
            "customer_segment": "OEM", "sla_flag": True, "escalation_indicators": ["safety_incident"],
            "suggested_response_template": "ACK-P1-SAFETY"}
    answers = [("a", json.dumps(good)), ("b", json.dumps({**good, "priority": "P1 - Critical"})),
               ("c", json.dumps({**good, "escalation_indicators": ["safety_incident", "safety_incident"]})),
               ("d", json.dumps({**good, "routing_queue": "XX-1"})), ("e", "not json"), ("f", None)]
    df = spark.createDataFrame([(k, T0, a, None) for k, a in answers],
                               "ticket_id string, received_at timestamp_ntz, answer string, model_error string")
    out = {r.ticket_id: r for r in C.parse_answers(df).collect()}
    assert out["a"].model_error is None and out["a"].priority == "P2-High"
    for key in "bcdef":
        assert out[key].model_error is not None and out[key].division is None


def test_pandas_model_failures_keep_their_rows(spark):
    def flaky(batch: pd.DataFrame) -> list:
        if batch["ticket_text"].str.contains("explode").any():
            raise RuntimeError("model unavailable")
        return [None] * len(batch)

    df = tickets(spark, [("t1", T0, "A", "Gold", "please explode", None)]).repartition(1)
    out = C.classify(df, C.PandasModel("flaky", flaky)).collect()
    assert len(out) == 1 and "model unavailable" in out[0].model_error and out[0].division is None


def test_escalation_rows_keep_tickets_without_indicators(spark):
    classified = spark.createDataFrame(
        [("t1", T0, ["safety_incident", "contractual_risk"]), ("t2", T0, []), ("t3", T0, None)],
        "ticket_id string, received_at timestamp_ntz, escalation_indicators array<string>")
    out = sorted((r.ticket_id, r.position, r.indicator) for r in C.escalation_rows(classified).collect())
    assert out == [("t1", 1, "safety_incident"), ("t1", 2, "contractual_risk"), ("t2", None, None),
                   ("t3", None, None)]


def test_daily_runs_equal_the_one_pass_backfill(spark):
    rows = [("t1", T0, "A", "Gold", "tape delaminated, line down", None),
            ("t1", T0 + dt.timedelta(days=1), "A", "Gold", "tape delaminated, line down again", None),
            ("t2", T0 + dt.timedelta(hours=15, minutes=30), "B", None, "spec sheet request", None),
            ("t2", T0 + dt.timedelta(hours=15, minutes=30), "B", None, "spec sheet request", None),  # repeat
            ("t3", T0 + dt.timedelta(days=2), "C", "Bronze", "", None),                              # blank text
            ("t4", T0 + dt.timedelta(days=9), "D", None, "outside the span", None)]
    t = tickets(spark, rows)
    start = dt.datetime(2026, 1, 1, 23, 59, 59)
    store = TableStore(spark, "test_routing")
    routed = spark.createDataFrame([], C.backfill_routed(t, start, start).schema)
    for day in range(4):
        new = C.classify_new(t, routed, start + dt.timedelta(days=day)).select(*routed.columns)
        routed = store.write(routed.unionByName(new), "routed")
    again = C.classify_new(t, routed, start + dt.timedelta(days=1))
    assert again.count() == 0  # rerunning a day adds nothing
    backfill = C.backfill_routed(t, start, start + dt.timedelta(days=3))
    assert routed.count() == 4
    rows = lambda df: sorted(tuple(r) for r in df.select(*routed.columns).collect())
    assert rows(routed) == rows(backfill)


def test_tickets_without_text_are_routed(spark):
    import datetime as dt

    from ledgerline.plans.classification import backfill_routed
    from ledgerline.sources.tables import SCHEMAS

    at = dt.datetime(2026, 1, 5, 12)
    tickets = spark.createDataFrame([("t1", at, None, None, None, None), ("t2", at, None, None, "Printer is down", None)], SCHEMAS["support_tickets"])
    routed = backfill_routed(tickets, dt.datetime(2026, 1, 5, 23, 59, 59), dt.datetime(2026, 1, 6, 23, 59, 59))
    assert {r["ticket_id"] for r in routed.collect()} == {"t1", "t2"}
