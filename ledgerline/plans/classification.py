"""Support-ticket routing: classify ticket versions into ten typed fields with a pluggable model.

A model returns one JSON answer per ticket (as a hosted language model would); Spark parses
it into the typed classification struct and holds every value to the allowed lists. A failed
or off-list answer keeps its row with null fields and ``model_error`` set.

Models:
- ``RuleModel``: keyword rules written as Spark expressions (JVM-side, the default).
- ``PandasModel``: any Python callable over Arrow batches (``mapInPandas``), for external models.
- ``LearnedModel``: Spark ML logistic regressions trained on labelled tickets (see ``labels``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.store import TableStore, source_key
from ledgerline.sources.tables import Tables

# Allowed values of the routing fields.
DIVISIONS = ("Industrial Adhesives & Tapes", "Safety & Industrial", "Electronics & Energy", "Healthcare",
             "Transportation & Electronics", "Consumer")
ISSUE_TYPES = ("Product Defect / Failure", "Technical Specification Inquiry", "Custom Formulation Request",
               "Supply Chain / Delivery", "Regulatory / Compliance", "Warranty / RMA", "Pricing / Contract Dispute",
               "Sample Request", "Application Engineering Support")
PRIORITIES = ("P1-Critical", "P2-High", "P3-Standard", "P4-Low")
SEGMENTS = ("OEM", "Distributor", "Converter", "End User", "Government/Defense")
TEMPLATES = ("ACK-P1-DEFECT", "ACK-P1-SAFETY", "ACK-P2-QUALITY", "ACK-P2-REGULATORY", "ACK-SPEC-REQUEST",
             "ACK-SAMPLE-REQUEST", "ACK-RMA", "ACK-WARRANTY", "ACK-APPENG", "ACK-GENERAL", "ACK-PRICING")
INDICATORS = ("production_line_down", "safety_incident", "regulatory_deadline", "executive_involvement",
              "contractual_risk")
# Routing queue prefix per division.
QUEUE_PREFIXES = {"Industrial Adhesives & Tapes": "IAT-", "Safety & Industrial": "SI-", "Electronics & Energy": "EE-",
                  "Healthcare": "HC-", "Transportation & Electronics": "TE-", "Consumer": "CON-"}
ALLOWED = {"division": DIVISIONS, "issue_type": ISSUE_TYPES, "priority": PRIORITIES, "customer_segment": SEGMENTS}
LABEL_FIELDS = ("division", "issue_type", "priority", "customer_segment", "sla_flag")

CLASSIFICATION_DDL = (
    "division string, issue_type string, priority string, priority_reasoning string, routing_queue string, "
    "product_family string, customer_segment string, sla_flag boolean, escalation_indicators array<string>, "
    "suggested_response_template string")
CLASSIFICATION_FIELDS = tuple(part.strip().split(" ")[0] for part in CLASSIFICATION_DDL.split(", "))
KEYS = ("ticket_id", "received_at")
ROUTED_DDL = (f"ticket_id string, received_at timestamp_ntz, {CLASSIFICATION_DDL}, model_error string, "
              "ticket_text string, classified_at timestamp_ntz")

PROMPT_TEMPLATE = (
    "Classify this support ticket for routing. Answer with JSON holding division, issue_type, priority, "
    "priority_reasoning, routing_queue, product_family, customer_segment, sla_flag, escalation_indicators and "
    "suggested_response_template.\nCustomer tier: {tier}\nTicket: {text}")


# --------------------------------------------------------------------------- models

class RoutingModel:
    """A model gives, per ticket version, a JSON answer and an optional error text."""
    name = "model"
    cost_tier = 2

    def answers(self, tickets: DataFrame) -> DataFrame:
        """(ticket_id, received_at, answer, model_error) for every input row."""
        raise NotImplementedError


def _first_match(text: Column, rules: list[tuple[str, str]], default: str | None) -> Column:
    out = F.lit(default).cast("string")
    for pattern, label in reversed(rules):
        out = F.when(text.rlike(pattern), F.lit(label)).otherwise(out)
    return out


# Keyword rules of the default model, (pattern over lower-cased text, value), first match wins.
DIVISION_RULES = [
    (r"\b(tape|adhesive|bonding|sealant)", "Industrial Adhesives & Tapes"),
    (r"\b(respirator|safety glasses|hard hat|ppe|fall protection|hearing)", "Safety & Industrial"),
    (r"\b(battery|electronic|semiconductor|display|circuit|solar)", "Electronics & Energy"),
    (r"\b(clinic|hospital|medical|wound|patient|surgical)", "Healthcare"),
    (r"\b(railcar|automotive|vehicle|aerospace|truck|fleet)", "Transportation & Electronics"),
    (r"\b(hobby|home|household|craft|retail shelf)", "Consumer"),
]
ISSUE_RULES = [
    (r"(delaminat|defect|fail|crack|peel|broke)", "Product Defect / Failure"),
    (r"(spec sheet|specification|datasheet|data sheet)", "Technical Specification Inquiry"),
    (r"(custom formulation|custom blend|formulat)", "Custom Formulation Request"),
    (r"(deliver|shipment|delayed|backorder|lead time)", "Supply Chain / Delivery"),
    (r"(regulat|complian|reach|rohs|certificat)", "Regulatory / Compliance"),
    (r"(return authorization|warranty|rma|replacement)", "Warranty / RMA"),
    (r"(price|pricing|rate dispute|invoice|contract rate)", "Pricing / Contract Dispute"),
    (r"(sample)", "Sample Request"),
    (r"(application|how to apply|help with)", "Application Engineering Support"),
]
PRIORITY_RULES = [
    (r"(line down|production stopped|safety incident|injur)", "P1-Critical"),
    (r"(quality escape|urgent|asap|sla at risk)", "P2-High"),
    (r"(no rush|when convenient|future reference|low priority)", "P4-Low"),
]
SEGMENT_RULES = [
    (r"(assembly plant|our production line|we manufacture)", "OEM"),
    (r"(distribution network|resell|our customers downstream)", "Distributor"),
    (r"(slit and convert|converting|we convert)", "Converter"),
    (r"(government|defense|agency|military)", "Government/Defense"),
]
INDICATOR_RULES = [
    (r"(line down|production stopped)", "production_line_down"),
    (r"(safety incident|injur)", "safety_incident"),
    (r"(regulatory deadline|audit deadline)", "regulatory_deadline"),
    (r"(ceo|vp |executive|director)", "executive_involvement"),
    (r"(penalty|breach|legal|terminate the contract)", "contractual_risk"),
]


def response_template(priority: Column, issue: Column, indicators: Column) -> Column:
    """Acknowledgement template from priority, issue type and escalation indicators."""
    return (F.when(F.array_contains(indicators, "safety_incident"), "ACK-P1-SAFETY")
             .when((priority == "P1-Critical") & (issue == "Product Defect / Failure"), "ACK-P1-DEFECT")
             .when(issue == "Product Defect / Failure", "ACK-P2-QUALITY")
             .when(issue == "Regulatory / Compliance", "ACK-P2-REGULATORY")
             .when(issue == "Technical Specification Inquiry", "ACK-SPEC-REQUEST")
             .when(issue == "Sample Request", "ACK-SAMPLE-REQUEST")
             .when(issue == "Warranty / RMA", "ACK-RMA")
             .when(issue == "Application Engineering Support", "ACK-APPENG")
             .when(issue == "Pricing / Contract Dispute", "ACK-PRICING")
             .otherwise("ACK-GENERAL"))


def routing_queue(division: Column, issue: Column) -> Column:
    prefix = F.lit("CON-")
    for div, p in reversed(list(QUEUE_PREFIXES.items())):
        prefix = F.when(division == div, F.lit(p)).otherwise(prefix)
    short = F.upper(F.regexp_replace(F.split(F.coalesce(issue, F.lit("general")), " ").getItem(0), "[^A-Za-z]", ""))
    return F.concat(prefix, short)


def complete_answer(division: Column, issue: Column, priority: Column, segment: Column, sla: Column,
                    text: Column, reasoning: Column) -> Column:
    """The ten-field answer as JSON, deriving queue, family, indicators and template."""
    indicators = F.filter(F.array(*[F.when(text.rlike(p), F.lit(v)) for p, v in INDICATOR_RULES]),
                          lambda x: x.isNotNull())
    family = F.regexp_extract(text, r"\b([a-z]+ (tape|kit|film|sheet|roll|foam|battery))\b", 1)
    answer = F.struct(
        division.alias("division"), issue.alias("issue_type"), priority.alias("priority"),
        reasoning.alias("priority_reasoning"), routing_queue(division, issue).alias("routing_queue"),
        F.when(family != "", family).alias("product_family"), segment.alias("customer_segment"),
        sla.alias("sla_flag"), indicators.alias("escalation_indicators"),
        response_template(priority, issue, indicators).alias("suggested_response_template"))
    return F.to_json(answer)


class RuleModel(RoutingModel):
    """Keyword rules as Spark expressions; deterministic, so the same text gives the same answer."""

    def __init__(self, name: str = "keyword_rules_v2", default_priority: str = "P3-Standard",
                 cost_tier: int = 1, priority_rules: list | None = None):
        self.name = name
        self.cost_tier = cost_tier
        self.default_priority = default_priority
        self.priority_rules = PRIORITY_RULES if priority_rules is None else priority_rules

    def answers(self, tickets: DataFrame) -> DataFrame:
        text = F.lower(F.coalesce(F.col("ticket_text"), F.lit("")))
        division = _first_match(text, DIVISION_RULES, "Industrial Adhesives & Tapes")
        issue = _first_match(text, ISSUE_RULES, "Application Engineering Support")
        priority = _first_match(text, self.priority_rules, self.default_priority)
        segment = _first_match(text, SEGMENT_RULES, "End User")
        staged = tickets.select(*KEYS, text.alias("_t"), division.alias("_d"), issue.alias("_i"),
                                priority.alias("_p"), segment.alias("_s"))
        sla = F.col("_p").isin("P1-Critical", "P2-High") | F.col("_t").contains("sla")
        reasoning = F.concat(F.lit("keyword rules gave "), F.col("_p"))
        return staged.select(*KEYS, complete_answer(F.col("_d"), F.col("_i"), F.col("_p"), F.col("_s"), sla,
                                                    F.col("_t"), reasoning).alias("answer"),
                             F.lit(None).cast("string").alias("model_error"))


class PandasModel(RoutingModel):
    """Wraps ``fn(batch: pandas.DataFrame) -> list[str | None]`` of JSON answers. The call runs in
    Arrow batches on the executors; an exception fails only the rows of that call, which are kept
    with the error text."""

    def __init__(self, name: str, fn: Callable[[pd.DataFrame], list], cost_tier: int = 3):
        self.name = name
        self.fn = fn
        self.cost_tier = cost_tier

    def answers(self, tickets: DataFrame) -> DataFrame:
        fn = self.fn
        cols = [*KEYS, "customer_account_tier", "ticket_text"]

        def run(batches):
            for pdf in batches:
                try:
                    out = list(fn(pdf))
                    err = [None] * len(pdf)
                except Exception as exc:  # model failures are row data, not job failures
                    out = [None] * len(pdf)
                    err = [f"{type(exc).__name__}: {exc}"] * len(pdf)
                yield pd.DataFrame({"ticket_id": pdf["ticket_id"], "received_at": pdf["received_at"],
                                    "answer": out, "model_error": err})

        return tickets.select(*cols).mapInPandas(
            run, "ticket_id string, received_at timestamp_ntz, answer string, model_error string")


# --------------------------------------------------------------------------- parsing and validation

def off_list(parsed: Column) -> Column:
    """Name of the first field whose value is outside its allowed list, else null."""
    checks = [F.when(parsed[f].isNotNull() & ~parsed[f].isin(*vals), F.lit(f)) for f, vals in ALLOWED.items()]
    checks.append(F.when(parsed["suggested_response_template"].isNotNull()
                         & ~parsed["suggested_response_template"].isin(*TEMPLATES), F.lit("suggested_response_template")))
    bad_ind = F.size(F.array_except(F.coalesce(parsed["escalation_indicators"], F.array().cast("array<string>")),
                                    F.array(*[F.lit(i) for i in INDICATORS]))) > 0
    dup_ind = F.size(F.array_distinct(parsed["escalation_indicators"])) < F.size(parsed["escalation_indicators"])
    checks.append(F.when(bad_ind | F.coalesce(dup_ind, F.lit(False)), F.lit("escalation_indicators")))
    queue_ok = parsed["routing_queue"].rlike("^(IAT|SI|EE|HC|TE|CON)-")
    checks.append(F.when(parsed["routing_queue"].isNotNull() & ~queue_ok, F.lit("routing_queue")))
    return F.coalesce(*checks)


def parse_answers(answers: DataFrame) -> DataFrame:
    """Typed fields from JSON answers; unparsable or off-list answers give null fields and an error."""
    parsed = F.from_json(F.col("answer"), CLASSIFICATION_DDL, {"mode": "PERMISSIVE"})
    staged = answers.select(*KEYS, "answer", "model_error", parsed.alias("_c"))
    bad = off_list(F.col("_c"))
    error = (F.when(F.col("model_error").isNotNull(), F.col("model_error"))
              .when(F.col("answer").isNull(), F.lit("no answer"))
              .when(F.col("_c").isNull() | (F.to_json(F.col("_c")) == "{}"), F.lit("unparsable answer"))
              .when(bad.isNotNull(), F.concat(F.lit("off-list value in "), bad)))
    staged = staged.withColumn("_err", error)
    ok = F.col("_err").isNull()
    return staged.select(*KEYS, *[F.when(ok, F.col(f"_c.{f}")).alias(f) for f in CLASSIFICATION_FIELDS],
                         F.col("_err").alias("model_error"))


def distinct_versions(tickets: DataFrame) -> DataFrame:
    """One row per (ticket_id, received_at); identical repeats count once."""
    return tickets.dropDuplicates(list(KEYS))


def classify(tickets: DataFrame, model: RoutingModel | None = None) -> DataFrame:
    model = model or RuleModel()
    return parse_answers(model.answers(tickets))


# --------------------------------------------------------------------------- incremental routing

def classify_new(tickets: DataFrame, routed: DataFrame, as_of: dt.datetime,
                 model: RoutingModel | None = None) -> DataFrame:
    """One daily run: versions of (as_of - 24h, as_of] whose (ticket_id, ticket_text) is not yet
    routed, classified and stamped with ``classified_at``; append the result to ``routed``."""
    lo, hi = F.lit(as_of - dt.timedelta(hours=24)).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz")
    window = distinct_versions(tickets.filter((F.col("received_at") > lo) & (F.col("received_at") <= hi)))
    done = routed.select("ticket_id", "ticket_text")
    new = window.join(done, window["ticket_id"].eqNullSafe(done["ticket_id"])
                      & window["ticket_text"].eqNullSafe(done["ticket_text"]), "left_anti")
    out = classify(new, model).withColumn("classified_at", hi)
    return out.join(new.select(*KEYS, "ticket_text"), list(KEYS))


def run_day(received_at: Column) -> Column:
    """The as_of (a day's 23:59:59) of the daily run whose window (as_of - 24h, as_of] holds
    ``received_at``."""
    end_of_day = F.to_date(received_at).cast("timestamp_ntz") + F.expr("INTERVAL 86399 SECONDS")
    return F.when(received_at <= end_of_day, end_of_day).otherwise(end_of_day + F.expr("INTERVAL 1 DAY"))


def first_runs(rows: DataFrame) -> DataFrame:
    """Only the rows of the earliest run that saw their (ticket_id, ticket_text); nulls are values of their own."""
    first = F.min("classified_at").over(Window.partitionBy("ticket_id", "ticket_text"))
    return rows.withColumn("_first_run", first).filter(F.col("classified_at") == F.col("_first_run")).drop("_first_run")


def backfill_routed(tickets: DataFrame, start: dt.datetime, end: dt.datetime,
                    model: RoutingModel | None = None, routed: DataFrame | None = None) -> DataFrame:
    """Rows to add to ``routed`` (none at first) for one daily run for each as_of from ``start`` to
    ``end``, computed in one pass: every version in the span goes to the first run that sees it,
    unless it is routed, or an earlier run routed the same ticket with the same text."""
    lo = F.lit(start - dt.timedelta(hours=24)).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    span = distinct_versions(tickets.filter((F.col("received_at") > lo) & (F.col("received_at") <= hi)))
    fresh = first_runs(span.withColumn("classified_at", run_day(F.col("received_at"))))
    if routed is not None:
        done = routed.select(F.col("ticket_id").alias("_id"), F.col("received_at").alias("_at"),
                             F.col("ticket_text").alias("_text"), F.col("classified_at").alias("_run"))
        fresh = fresh.join(done, F.col("ticket_id").eqNullSafe(F.col("_id"))
                           & ((F.col("received_at") == F.col("_at"))
                              | (F.col("ticket_text").eqNullSafe(F.col("_text")) & (F.col("_run") < F.col("classified_at")))),
                           "left_anti")
    out = classify(fresh, model)
    return out.join(fresh.select(*KEYS, "ticket_text", "classified_at"), list(KEYS))


# --------------------------------------------------------------------------- label checks

def labelled(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("expected_output").isNotNull())


def label_validation(tickets: DataFrame) -> DataFrame:
    rows = labelled(tickets)
    parts = []
    for f in LABEL_FIELDS:
        v = F.col(f"expected_output.{f}")
        invalid = F.count_if(v.isNotNull() & ~v.isin(*ALLOWED[f])) if f in ALLOWED else F.lit(0)
        parts.append(rows.agg(F.count(F.lit(1)).alias("checked"), F.count_if(v.isNull()).alias("missing"),
                              invalid.alias("invalid")).select(F.lit(f).alias("field"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    checked = F.col("checked")
    return out.select("field", checked.cast("bigint"), F.col("missing").cast("bigint"),
                      F.col("invalid").cast("bigint"),
                      F.round(F.try_divide((checked - F.col("missing") - F.col("invalid")).cast("double"),
                                           checked.cast("double")), 3).alias("adherence"))


def label_counts(tickets: DataFrame, field: str = "priority") -> DataFrame:
    if field not in ALLOWED:
        raise ValueError(f"field must be one of {sorted(ALLOWED)}")
    return (labelled(tickets).groupBy(F.col(f"expected_output.{field}").alias("value"))
            .agg(F.count(F.lit(1)).alias("tickets"))
            .orderBy(F.col("tickets").desc(), F.col("value").asc_nulls_first()))


def escalation_rows(classified: DataFrame) -> DataFrame:
    """One row per escalation indicator, in array order; tickets without any keep one null row."""
    return classified.select(*KEYS, F.posexplode_outer("escalation_indicators").alias("_pos", "indicator")).select(
        *KEYS, F.when(F.col("indicator").isNotNull(), F.col("_pos") + 1).cast("int").alias("position"), "indicator")


def token_count(text: Column) -> Column:
    """Tokens of a text: words and single punctuation marks."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\w+|[^\w\s]"), 0))


def prompt_text(tier: Column, text: Column) -> Column:
    head, rest = PROMPT_TEMPLATE.split("{tier}")
    mid, tail = rest.split("{text}")
    return F.concat(F.lit(head), F.coalesce(tier, F.lit("unknown")), F.lit(mid), F.coalesce(text, F.lit("")),
                    F.lit(tail))


# --------------------------------------------------------------------------- jobs

SPAN_START = dt.datetime(2026, 1, 1, 23, 59, 59)
SPAN_END = dt.datetime(2026, 6, 30, 23, 59, 59)


def ticket_classification_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every ticket version; predictions are stored before anything scores them."""
    out = classify(distinct_versions(Tables(spark, source_dir).support_tickets))
    return TableStore(spark, "tickets").write(out, "ticket_predictions")


def label_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_validation(Tables(spark, source_dir).support_tickets)


def label_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return label_counts(Tables(spark, source_dir).support_tickets, "priority")


def classify_new_tickets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The routed table after the daily runs of the first half of 2026. Only versions that it lacks
    are classified and appended; it keeps the ticket text, by which later runs know what is routed."""
    store = TableStore(spark, f"tickets/{source_key(source_dir)}")
    routed = store.read_appended("routed_tickets", ROUTED_DDL)
    store.append(backfill_routed(Tables(spark, source_dir).support_tickets, SPAN_START, SPAN_END, routed=routed), "routed_tickets")
    return first_runs(store.read_appended("routed_tickets")).drop("ticket_text")


def escalation_indicator_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return escalation_rows(classify(distinct_versions(Tables(spark, source_dir).support_tickets)))
