"""Jobs that keep tables: a second run changes nothing, and streams end as their batch twins."""

import datetime as dt
import glob
import os
import shutil
import tempfile

from ledgerline.plans import intake
from ledgerline.sources.store import TableStore, source_key
from ledgerline.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1, 9)


def add_file(spark, folder, table, rows):
    """Land one more file of made-up rows in a table's folder."""
    staging = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{staging}/x")
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    number = len(os.listdir(f"{folder}/{table}.parquet"))
    shutil.copy(glob.glob(f"{staging}/x/*.parquet")[0], f"{folder}/{table}.parquet/part-{number}.parquet")


def rows_of(df):
    return sorted(map(repr, df.collect()))


def order(batch, order_id, name="A", amount="10.00", quantity="1", status="PENDING"):
    return (batch, T0, order_id, name, "2026-01-01", amount, quantity, status)


def test_quarantine_and_repair_rerun_without_effect_and_take_only_new_batches(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    add_file(spark, folder, "order_intake", [order(0, "1"), order(0, "2", name=None), order(0, "x")])
    store = intake._store(spark, folder)
    tables = lambda: (rows_of(store.read_appended("orders").select("order_id", "customer_name")),
                      rows_of(store.read("order_errors").select("raw_order_id", "error_code")))
    assert intake.order_intake_quarantine_job(spark, folder).count() == 3
    assert [len(t) for t in tables()] == [1, 2]
    assert intake.order_intake_repair_replay_job(spark, folder).filter("recovered").count() == 1
    after = tables()
    assert [len(t) for t in after] == [2, 1]
    intake.order_intake_repair_replay_job(spark, folder)
    intake.order_intake_quarantine_job(spark, folder)
    assert tables() == after
    add_file(spark, folder, "order_intake", [order(1, "3"), order(1, "4", name=None)])
    assert intake.order_intake_quarantine_job(spark, folder).count() == 5
    assert [len(t) for t in tables()] == [3, 2]
    intake.order_intake_repair_replay_job(spark, folder)
    assert [len(t) for t in tables()] == [4, 1]


def test_refresh_accounts_for_every_row(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="feed-")
    add_file(spark, folder, "order_intake", [order(2, "1", amount="9"), order(0, "1"), order(0, "1"), order(0, "2"), order(0, "2", name=None), order(0, "x")])
    add_file(spark, folder, "order_intake", [order(2, "2", name=None), order(2, "2", name="UNKNOWN"), order(2, "4"), order(3, None)])
    want = [(0, 5, 1, 2, 2, 0, 1, 0, 1), (2, 4, 0, 0, 4, 1, 2, 1, 3), (3, 1, 1, 0, 0, 0, 0, 0, 3)]
    for _ in range(2):
        assert sorted(map(tuple, intake.order_intake_refresh_job(spark, folder).collect())) == want
    report = intake.order_intake_refresh_job(spark, sf_small)
    off = report.filter("received_rows <> applied_rows + duplicate_rows + rejected_rows").count()
    store = TableStore(spark, f"order_intake_refresh/{source_key(sf_small)}")
    assert off == 0 and report.agg({"total_orders": "max"}).first()[0] == store.read("orders").count()
    assert report.agg({"updated_orders": "sum"}).first()[0] > 0


def test_a_file_written_again_with_more_rows_adds_only_these(spark):
    folder, rows = tempfile.mkdtemp(prefix="feed-"), [order(0, "1"), order(0, "1"), order(0, None)]
    for more in ([], [order(0, "1"), order(1, "5")]):
        staging = tempfile.mkdtemp(prefix="landing-")
        spark.createDataFrame(rows + more, SCHEMAS["order_intake"]).coalesce(1).write.parquet(f"{staging}/x")
        shutil.copy(glob.glob(f"{staging}/x/*.parquet")[0], f"{folder}/order_intake.parquet")
        assert intake.order_intake_quarantine_job(spark, folder).count() == 3 + len(more)
        assert intake.order_intake_quarantine_job(spark, folder).count() == 3 + len(more)


def test_upsert_logs_invalid_and_duplicate_rows_and_gives_the_table_after_each_batch(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    add_file(spark, folder, "order_intake", [order(0, "1"), order(0, "x"), order(0, "2"), order(0, "2", amount="5"),
                                             order(1, "1", amount="12.00"), order(1, "3")])
    store = intake._store(spark, folder)
    for _ in range(2):
        final = intake.order_intake_upsert_job(spark, folder)
        assert {(r.order_id, str(r.total_amount)) for r in final.collect()} == {(1, "12.00"), (3, "10.00")}
        assert sorted(r.error_code for r in store.read("upsert_errors").collect()) == ["CAST", "DUPLICATE_KEY", "DUPLICATE_KEY"]
    first = intake.orders_after(store.read("orders_applied"), 0).collect()
    assert [(r.order_id, str(r.total_amount)) for r in first] == [(1, "10.00")]


def test_logged_update_writes_its_table_and_log(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    add_file(spark, folder, "order_intake", [order(0, "1"), order(0, "2", quantity="0")])
    store = intake._store(spark, folder)
    intake.order_update_logged_job(spark, folder)
    assert {r.order_id: str(r.total_amount) for r in store.read("orders_updated").collect()} == {1: "11.00", 2: "10.00"}
    assert [r.order_id for r in store.read("update_errors").collect()] == [2]
