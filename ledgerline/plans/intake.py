"""Order intake: validate the raw order feed against the orders table contract.

The feed arrives as text in load batches. ``quarantine`` types every row or routes it to the
error table with the first failing column; ``repair`` fixes what a default can fix;
``strict_batches`` is the all-or-nothing variant; ``upsert_state`` merges accepted rows
batch by batch into a keyed table. Every step is a DataFrame function so batch jobs and the
streaming job share the same rules.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.quality import (ColumnSpec, Rule, TableContract, error_records, rule_report,
                                          typed_load)
from ledgerline.operators.relational import union_all
from ledgerline.sources.store import TableStore, source_key
from ledgerline.sources.tables import Tables

ORDERS_CONTRACT = TableContract(
    "orders",
    columns=(
        ColumnSpec("order_id", "bigint", nullable=False),
        ColumnSpec("customer_name", "string", nullable=False, max_length=50),
        ColumnSpec("order_date", "date", nullable=False),
        ColumnSpec("total_amount", "decimal(10,2)"),
        ColumnSpec("quantity", "bigint"),
        ColumnSpec("status", "string", max_length=20),
    ),
)
FEED_KEYS = ("batch_id", "loaded_at")
RAW_COLUMNS = tuple(f"raw_{c.name}" for c in ORDERS_CONTRACT.columns)
TYPED_COLUMNS = tuple(c.name for c in ORDERS_CONTRACT.columns)
DEFAULT_CUSTOMER = "UNKNOWN"


def quarantine(feed: DataFrame, contract: TableContract = ORDERS_CONTRACT) -> DataFrame:
    """One row per feed row: raw values, accepted flag, first error and typed values."""
    return typed_load(feed, contract, keep=FEED_KEYS)


def accepted_orders(checked: DataFrame) -> DataFrame:
    return checked.filter("accepted").select(*FEED_KEYS, *TYPED_COLUMNS)


def error_summary(checked: DataFrame) -> DataFrame:
    """Rejected rows by (error_code, error_column) with counts, batches, load span and an example."""
    failing_value = F.lit(None).cast("string")
    for c in TYPED_COLUMNS:
        failing_value = F.when(F.col("error_column") == c, F.col(f"raw_{c}")).otherwise(failing_value)
    return (checked.filter(~F.col("accepted"))
            .groupBy("error_code", "error_column")
            .agg(F.count(F.lit(1)).alias("rejected_rows"), F.count_distinct("batch_id").alias("batches"),
                 F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
                 F.min(failing_value).alias("example_value")))


def repair(rejected: DataFrame, contract: TableContract = ORDERS_CONTRACT) -> DataFrame:
    """Re-check rejected rows after filling a null customer name with 'UNKNOWN'; nothing else is guessed."""
    fixed = rejected.select(
        *FEED_KEYS, *RAW_COLUMNS,
        *[(F.coalesce(F.col(f"raw_{c}"), F.lit(DEFAULT_CUSTOMER)) if c == "customer_name" else F.col(f"raw_{c}"))
          .alias(c) for c in TYPED_COLUMNS])
    rechecked = typed_load(fixed, contract, raw_prefix="_fixed_", keep=FEED_KEYS + RAW_COLUMNS)
    return rechecked.select(*FEED_KEYS, *RAW_COLUMNS, F.col("accepted").alias("recovered"), "error_code",
                            "error_column", *TYPED_COLUMNS)


def strict_batches(checked: DataFrame) -> DataFrame:
    """Per batch: rows, failing rows, whether it loads (no failures) and the earliest failure's code."""
    failed = ~F.col("accepted")
    first = F.struct("loaded_at", *RAW_COLUMNS, "error_code")
    return (checked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(failed).alias("failed_rows"),
                 F.min(F.when(failed, first)).alias("_first"))
            .select("batch_id", F.col("row_count").cast("bigint"), F.col("failed_rows").cast("bigint"),
                    (F.col("failed_rows") == 0).alias("loaded"), F.col("_first.error_code").alias("first_error_code")))


def strict_landed_rows(checked: DataFrame, batches: DataFrame) -> DataFrame:
    """Typed rows of the batches that load completely."""
    ok = batches.filter("loaded").select("batch_id")
    return accepted_orders(checked).join(ok, "batch_id", "left_semi")


# --------------------------------------------------------------------------- keyed upsert

def batch_candidates(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicable rows: one per batch and order_id, duplicate-key rows: logged, not applied).

    Identical accepted rows count once; an order_id whose accepted rows in one batch differ in
    any typed value is a duplicate-key error for that batch."""
    rows = checked.filter("accepted").select("batch_id", *TYPED_COLUMNS).distinct()
    w = Window.partitionBy("batch_id", "order_id")
    counted = rows.withColumn("_versions", F.count(F.lit(1)).over(w))
    applicable = counted.filter(F.col("_versions") == 1).drop("_versions")
    duplicates = counted.filter(F.col("_versions") > 1).drop("_versions")
    return applicable, duplicates


def upsert_state(applicable: DataFrame) -> DataFrame:
    """The keyed table after applying every batch in ascending batch_id: the first applied row
    inserts all values; later rows update total_amount and status. Computed as one aggregate
    per order_id, equal to folding ``apply_batch`` over the batches in order."""
    row = F.struct("batch_id", *TYPED_COLUMNS)
    agg = applicable.groupBy("order_id").agg(F.min_by(row, F.col("batch_id")).alias("_first"),
                                             F.max_by(row, F.col("batch_id")).alias("_last"))
    return agg.select(
        "order_id", F.col("_first.customer_name").alias("customer_name"),
        F.col("_first.order_date").alias("order_date"), F.col("_first.quantity").alias("quantity"),
        F.col("_last.total_amount").alias("total_amount"), F.col("_last.status").alias("status"),
        F.col("_first.batch_id").alias("first_batch_id"), F.col("_last.batch_id").alias("last_batch_id"))


def apply_batch(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch's applicable rows (one per order_id) into the keyed table.

    Applying a batch whose id is not newer than a row's last_batch_id changes nothing for that
    row, so replaying a batch is a no-op."""
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in ("batch_id",) + TYPED_COLUMNS])
    j = state.join(b, state["order_id"] == b["_b_order_id"], "full")
    known = F.col("order_id").isNotNull()
    incoming = F.col("_b_order_id").isNotNull()
    newer = incoming & (~known | (F.col("_b_batch_id") > F.col("last_batch_id")))
    inserting = incoming & ~known
    return j.select(
        F.coalesce("order_id", "_b_order_id").alias("order_id"),
        F.when(inserting, F.col("_b_customer_name")).otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(inserting, F.col("_b_order_date")).otherwise(F.col("order_date")).alias("order_date"),
        F.when(inserting, F.col("_b_quantity")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(newer, F.col("_b_total_amount")).otherwise(F.col("total_amount")).alias("total_amount"),
        F.when(newer, F.col("_b_status")).otherwise(F.col("status")).alias("status"),
        F.when(inserting, F.col("_b_batch_id")).otherwise(F.col("first_batch_id")).alias("first_batch_id"),
        F.when(newer, F.col("_b_batch_id")).otherwise(F.col("last_batch_id")).alias("last_batch_id"))


def merge_batches(state: DataFrame, applicable: DataFrame) -> DataFrame:
    """Apply any number of batches to the keyed table in one aggregate, equal to applying them one
    by one in ascending batch_id: per order the oldest insert and the newest update win. Rows of a
    batch already applied tie with the state's own values, so a replay changes nothing."""
    insert_cols = ("customer_name", "order_date", "quantity")
    update_cols = ("total_amount", "status")
    old = state.select("order_id",
                       F.struct(F.col("first_batch_id").alias("b"), *insert_cols).alias("_ins"),
                       F.struct(F.col("last_batch_id").alias("b"), *update_cols).alias("_upd"))
    new = applicable.select("order_id",
                            F.struct(F.col("batch_id").alias("b"), *insert_cols).alias("_ins"),
                            F.struct(F.col("batch_id").alias("b"), *update_cols).alias("_upd"))
    agg = old.unionByName(new).groupBy("order_id").agg(
        F.min_by("_ins", F.col("_ins.b")).alias("_ins"), F.max_by("_upd", F.col("_upd.b")).alias("_upd"))
    return agg.select("order_id", *[F.col(f"_ins.{c}").alias(c) for c in insert_cols],
                      *[F.col(f"_upd.{c}").alias(c) for c in update_cols],
                      F.col("_ins.b").alias("first_batch_id"), F.col("_upd.b").alias("last_batch_id")
                      ).select("order_id", "customer_name", "order_date", "quantity", "total_amount", "status",
                               "first_batch_id", "last_batch_id")


VERSIONS_DDL = ("batch_id bigint, order_id bigint, customer_name string, order_date date, total_amount decimal(10,2), "
                "quantity bigint, status string")
ORDERS_DDL = ("order_id bigint, customer_name string, order_date date, quantity bigint, total_amount decimal(10,2), "
              "status string, first_batch_id bigint, last_batch_id bigint")
ORDER_BUCKETS = 32  # of a stored table; its number must stay as it is


def apply_to_buckets(store: TableStore, accepted: DataFrame, part: str) -> None:
    """Apply accepted feed rows to the keyed orders, rewriting only the hash buckets of the orders they name.

    Beside the orders, each bucket keeps all versions its orders were sent in. Rows of a known batch may
    therefore come at any time, in any order: whether they repeat, change or conflict with earlier rows
    is decided as if the whole batch had come at once."""
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_BUCKETS)).cast("int").alias("bucket")
    sent = accepted.select("batch_id", *TYPED_COLUMNS).distinct()
    touched = [r["bucket"] for r in sent.select(bucket).distinct().collect()]
    if not touched:
        return
    versions = store.read_buckets("order_versions", VERSIONS_DDL, "order_id", touched).unionByName(sent).distinct()
    store.replace_buckets(versions.select("*", bucket), "order_versions", touched, part)
    versions = store.read_buckets("order_versions", VERSIONS_DDL, "order_id", touched)
    applicable, duplicates = batch_candidates(versions.withColumn("accepted", F.lit(True)))
    store.replace_buckets(duplicates.select("*", bucket), "duplicate_rows", touched, part)
    store.replace_buckets(upsert_state(applicable).select("*", bucket), "orders", touched, part)


def empty_orders_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ORDERS_DDL)


# --------------------------------------------------------------------------- logged update

def update_logged(orders: DataFrame, new_values: dict[str, str], where: str = "true",
                  rules: tuple[Rule, ...] = ()) -> DataFrame:
    """Update matching rows with SQL expressions; a row whose new value errors (a ``try_``
    expression gives NULL from non-NULL inputs) or breaks a rule keeps its old values and is
    logged. Output: every row with its resulting values, ``update_status`` (UPDATED, FAILED or
    UNCHANGED) and ``update_error``."""
    target = F.coalesce(F.expr(where), F.lit(False))
    staged = orders.withColumns({f"_new_{c}": F.expr(e) for c, e in new_values.items()})
    errs = []
    for c, e in new_values.items():
        inputs = [F.col(x) for x in orders.columns if re.search(rf"\b{re.escape(x)}\b", e)]
        inputs_ok = F.lit(True)
        for x in inputs:
            inputs_ok = inputs_ok & x.isNotNull()
        errs.append(F.when(F.col(f"_new_{c}").isNull() & inputs_ok, F.lit(f"EXPRESSION_ERROR on {c}")))
    after = {c: F.col(f"_new_{c}") for c in new_values}
    for r in rules:
        pred = r.predicate
        for c in new_values:
            pred = re.sub(rf"\b{re.escape(c)}\b", f"_new_{c}", pred)
        errs.append(F.when(F.coalesce(~F.expr(pred), F.lit(False)), F.lit(f"CHECK {r.name}")))
    error = F.coalesce(*errs) if errs else F.lit(None).cast("string")
    staged = staged.withColumn("update_error", F.when(target, error))
    ok = target & F.col("update_error").isNull()
    out = staged.select(
        *[F.when(ok, after[c]).otherwise(F.col(c)).cast(orders.schema[c].dataType).alias(c) if c in after
          else F.col(c) for c in orders.columns],
        F.when(~target, "UNCHANGED").when(ok, "UPDATED").otherwise("FAILED").alias("update_status"),
        "update_error")
    return out


# --------------------------------------------------------------------------- jobs

def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore(spark, f"order_intake/{source_key(source_dir)}")


def new_rows(store: TableStore, feed: DataFrame) -> DataFrame:
    """The feed's rows that no earlier load has taken, with the file they are from.

    Files count, not batch ids, as a batch may come in several files. Of a file that was written again
    only the rows that it did not hold before are new."""
    rows = feed.select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("written_at"))
    if not store.parts("checked_rows"):
        return rows
    taken = store.read_appended("checked_rows")
    rows = rows.join(taken.select("source_file", "written_at").distinct(), ["source_file", "written_at"], "left_anti")
    written = rows.select("source_file", "written_at").distinct()
    columns = [*feed.columns, "source_file"]
    held = taken.join(written, "source_file", "left_semi").select(
        *[F.col(f"raw_{c}").alias(c) if c in TYPED_COLUMNS else F.col(c) for c in columns])
    return rows.select(columns).exceptAll(held).join(written, "source_file")


def load_new_rows(store: TableStore, feed: DataFrame) -> list[str]:
    """Check the rows that are new in the feed and store them as one load; returns the names of all loads.

    Every later table takes its rows from a stored load under the load's name, so a run that stopped
    half-way is finished by the next one, and a rerun adds nothing. Loads of one feed run one at a time.
    """
    loads, new = store.part_keys("checked_rows"), new_rows(store, feed)
    if not loads or not new.isEmpty():
        loads.append(f"{len(loads):09d}")
        store.append(typed_load(new, ORDERS_CONTRACT, keep=(*FEED_KEYS, "source_file", "written_at")), "checked_rows", part=loads[-1])
    done = store.part_keys("orders")
    for load in loads:
        if load not in done:
            store.append(accepted_orders(store.read_part("checked_rows", load)), "orders", part=load)
    return loads


def write_error_log(store: TableStore, loads: list[str]) -> DataFrame:
    """The open errors: rejected rows of every load, less those that a repair has recovered."""
    repaired = store.part_keys("repaired")
    unrepaired = [load for load in loads if load not in repaired]
    rows = [store.read_parts("repaired", repaired).withColumnRenamed("recovered", "accepted")] if repaired else []
    rows += [store.read_parts("checked_rows", unrepaired)] if unrepaired else []
    return store.write(union_all([error_records(r, ORDERS_CONTRACT, keep=("batch_id",)) for r in rows]), "order_errors")


def order_intake_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the feed; append accepted rows to the orders target and log rejected rows in the error table."""
    store = _store(spark, source_dir)
    write_error_log(store, load_new_rows(store, Tables(spark, source_dir).order_intake))
    return store.read_appended("checked_rows").drop("source_file", "written_at")


def order_intake_error_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return error_summary(quarantine(Tables(spark, source_dir).order_intake))


def order_intake_repair_replay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the rejected rows of every load once: recovered rows move from the error log to the orders target."""
    store = _store(spark, source_dir)
    loads = load_new_rows(store, Tables(spark, source_dir).order_intake)
    done = store.part_keys("orders")
    for load in loads:
        if f"{load}-repaired" in done:
            continue
        rejected = store.read_part("checked_rows", load).filter(~F.col("accepted")).select(*FEED_KEYS, *RAW_COLUMNS)
        store.append(repair(rejected), "repaired", part=load)
        recovered = store.read_part("repaired", load).filter("recovered").select(*FEED_KEYS, *TYPED_COLUMNS)
        store.append(recovered, "orders", part=f"{load}-repaired")
    write_error_log(store, loads)
    return store.read_appended("repaired")


def order_intake_strict_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each batch all-or-nothing and report every batch."""
    store = _store(spark, source_dir)
    checked = quarantine(Tables(spark, source_dir).order_intake)
    batches = store.write(strict_batches(checked), "strict_batches")
    store.write(strict_landed_rows(checked, batches), "orders_strict")
    return batches


def upsert_errors(checked: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Rows an upsert leaves out: invalid ones with their first error, and those whose key repeats in a batch."""
    invalid = error_records(checked, ORDERS_CONTRACT, keep=("batch_id",))
    payload = F.to_json(F.struct(*TYPED_COLUMNS), {"ignoreNullFields": "false"})
    return invalid.select("batch_id", "error_code", "error_column", "error_data").unionByName(
        duplicates.select("batch_id", F.lit("DUPLICATE_KEY").alias("error_code"), F.lit("order_id").alias("error_column"),
                          payload.alias("error_data")))


def orders_after(applied: DataFrame, batch_id: int) -> DataFrame:
    """The keyed orders table as it was after a batch, from the stored rows that each batch applied."""
    return upsert_state(applied.filter(F.col("batch_id") <= batch_id))


def order_intake_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into the keyed orders table; duplicate-key and invalid rows are logged.

    The applied rows are stored by batch, which gives the table after any batch (``orders_after``)
    without a full copy of it per batch. All tables follow from the feed, so a rerun changes none.
    """
    store = _store(spark, source_dir)
    checked = store.write(quarantine(Tables(spark, source_dir).order_intake), "upsert_checked")
    applicable, duplicates = batch_candidates(checked)
    store.write(upsert_errors(checked, duplicates), "upsert_errors")
    applied = store.write(applicable.repartition("batch_id", F.pmod(F.xxhash64("order_id"), F.lit(16))), "orders_applied",
                          partition_by=["batch_id"])
    return store.write(upsert_state(applied.withColumn("batch_id", F.col("batch_id").cast("bigint"))), "orders_keyed")


def batch_report(checked: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per batch that accounts for all its rows and for what they did to the orders table.

    ``checked`` is every feed row, ``valid`` the typed rows that may apply, with a ``recovered`` flag."""
    values = F.struct(*TYPED_COLUMNS)
    keys = valid.groupBy("batch_id", "order_id").agg(
        F.count("*").alias("n"), F.count_if("recovered").alias("recovered"), (~F.min(values).eqNullSafe(F.max(values))).alias("conflict"))
    first = F.min(F.when(~F.col("conflict"), F.col("batch_id"))).over(Window.partitionBy("order_id"))
    applied = ~F.col("conflict")
    total = lambda count, where: F.sum(F.when(where, F.col(count)).otherwise(0))
    outcome = keys.withColumn("first", first).groupBy("batch_id").agg(
        F.sum("n").alias("valid"), total("n", ~applied).alias("duplicate_rows"), total("n", applied).alias("applied_rows"),
        total("recovered", applied).alias("recovered_rows"), F.count_if(applied & (F.col("first") == F.col("batch_id"))).alias("inserted_orders"),
        F.count_if(applied & (F.col("first") < F.col("batch_id"))).alias("updated_orders"))
    batches = checked.groupBy("batch_id").agg(F.count("*").alias("received_rows")).join(outcome, "batch_id", "left").fillna(0)
    # A running sum over batches, of which there is one row each.
    return batches.select("batch_id", "received_rows", (F.col("received_rows") - F.col("valid")).alias("rejected_rows"), "duplicate_rows", "applied_rows",
                          "recovered_rows", "inserted_orders", "updated_orders",
                          F.sum("inserted_orders").over(Window.orderBy("batch_id")).alias("total_orders"))


def order_intake_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole intake: validate, repair, merge into the orders table, log what is left out, and report every batch.

    All tables follow from the feed, so a rerun changes none."""
    store = TableStore(spark, f"order_intake_refresh/{source_key(source_dir)}")
    checked = store.write(quarantine(Tables(spark, source_dir).order_intake), "checked")
    repaired = store.write(repair(checked.filter(~F.col("accepted"))), "repaired")
    typed = lambda rows, recovered: rows.select("batch_id", *TYPED_COLUMNS, F.lit(recovered).alias("recovered"))
    valid = typed(checked.filter("accepted"), False).unionByName(typed(repaired.filter("recovered"), True))
    applicable, duplicates = batch_candidates(valid.withColumn("accepted", F.lit(True)))
    store.write(upsert_state(applicable), "orders")
    store.write(upsert_errors(repaired.withColumnRenamed("recovered", "accepted"), duplicates), "order_errors")
    return store.write(batch_report(checked, valid), "batch_report")


def order_update_logged_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute total_amount as a 10 percent surcharge divided over the units ordered and back,
    a new value that fails on orders with zero quantity; failing rows keep their old value.

    Writes the updated orders and the log of failed rows; returns every row with its outcome."""
    store = _store(spark, source_dir)
    orders, _ = batch_candidates(quarantine(Tables(spark, source_dir).order_intake))
    outcome = store.write(update_logged(
        upsert_state(orders),
        {"total_amount": "try_multiply(try_divide(total_amount * 1.1, quantity), quantity)"},
        where="status <> 'CANCELLED'",
        rules=(Rule("amount_nonnegative", "total_amount >= 0"),)), "update_outcome")
    store.write(outcome.drop("update_status", "update_error"), "orders_updated")
    store.write(outcome.filter("update_status = 'FAILED'"), "update_errors")
    return outcome


ITEM_RULES = (
    Rule("quantity_nonzero", "quantity <> 0"),
    Rule("price_nonnegative", "unit_price >= 0"),
    Rule("item_number_format", "item_number rlike '^[0-9]{6}$'"),
)


def bronze_constraint_contract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare rules on the ERP item extract, add one (validated against existing rows), drop one,
    and list the remaining rules with their violation counts over all rows."""
    items = Tables(spark, source_dir).erp_order_items
    contract = TableContract("erp_order_items", rules=ITEM_RULES)
    contract = contract.add_rule(Rule("material_number_length", "length(material_number) = 18"))
    contract = contract.drop_rule("price_nonnegative")
    listed = contract.describe(spark).filter(~F.col("rule_name").endswith("_not_null"))
    report = rule_report(items, contract)
    return listed.join(report.drop("predicate"), "rule_name").select(
        "table_name", "rule_name", "predicate", "violations", "checked_rows")


TICKETS_DDL = ("ticket_id string, received_at timestamp_ntz, customer_name string, customer_account_tier string, "
               "ticket_text string")
TICKET_LOAD_TIME = dt.datetime(2026, 7, 1)
DATED_BEFORE = dt.datetime(2026, 4, 1)


def append_tickets(store: TableStore, rows: DataFrame, part: str, load_time: dt.datetime) -> None:
    """Add tickets by the columns they list; a ticket without a received_at column gets the load time."""
    loaded = F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    store.insert(rows, "tickets", TICKETS_DDL, {"received_at": loaded}, part)


def ticket_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets of the first quarter with all their columns, later ones by id, name and text only."""
    tickets = Tables(spark, source_dir).support_tickets
    store = TableStore(spark, f"ticket_append/{source_key(source_dir)}")
    early = F.coalesce(F.col("received_at") < F.lit(DATED_BEFORE.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))
    append_tickets(store, tickets.filter(early).drop("expected_output"), "dated", TICKET_LOAD_TIME)
    append_tickets(store, tickets.filter(~early).select("ticket_text", "ticket_id", "customer_name"), "undated", TICKET_LOAD_TIME)
    return store.read_appended("tickets")
