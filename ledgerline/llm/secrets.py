"""Secret scanning with built-in functions only.

Known forms (assignments to password-like names, access keys, long hex strings) are found by
pattern. Other long strings are judged by two character Markov models, one of random strings and
one of ordinary identifiers: a string is reported if its log-likelihood ratio favours random.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import text_of

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# What the models judge: runs of 16 or more such characters with a letter in them.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z][a-z_]{7,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 6
# Documents that ordinary words are taken from to train on, about.
FIT_DOCUMENTS = 2000
MIN_RATIO = 0.0


def spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, rank, end, kind, value); code points, end exclusive.

    The text between matches, and the matches, add up to each match's place.
    """
    whole, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    parts = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(between, 1, F.size(whole)).alias("before"))
    rank = KINDS.index(kind)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["before"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    listed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda found: found["spans"])
    return F.when(text.rlike(pattern), listed).otherwise(empty)


def known_spans(text: Column) -> Column:
    assigned = F.filter(spans(text, ASSIGN, "assign", 2), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    return F.concat(assigned, spans(text, ACCESS, "access"), spans(text, HEX, "hex"))


def labelled_samples(docs: DataFrame, text_col: str, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """(value, is_random): the values of known forms in all documents, and ordinary words of about ``fit_documents``."""
    text = docs.select(text_of(text_col).alias("text"))
    secrets = text.filter(F.col("text").rlike(f"{ASSIGN}|(?-i:{ACCESS})|(?-i:{HEX})")).select(F.explode(known_spans(F.col("text"))["value"]).alias("value"))
    share = min(1.0, fit_documents / max(docs.count(), 1))
    words = text.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select(
        F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("value"))
    return secrets.withColumn("is_random", F.lit(True)).unionByName(words.withColumn("is_random", F.lit(False)))


def fit_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character, random) - log P(next | character, ordinary) for each pair of the alphabet.

    Pairs are counted over all samples; at most one count per pair and model reaches the driver.
    """
    pairs = samples.filter(F.length("value") > 1).select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
    known = pairs.filter(F.col("pair").rlike(f"^[{ALPHABET}]{{2}}$")).groupBy("is_random", "pair").agg(F.count("*").alias("n"))
    counts = {(r["is_random"], r["pair"]): r["n"] for r in known.collect()}
    size, ratios = len(ALPHABET), []
    for a in ALPHABET:
        totals = {kind: sum(counts.get((kind, a + b), 0) for b in ALPHABET) for kind in (True, False)}
        chance = lambda kind, b: log((counts.get((kind, a + b), 0) + 0.5) / (totals[kind] + 0.5 * size))
        ratios += [chance(True, b) - chance(False, b) for b in ALPHABET]
    return ratios


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """The summed log ratio over a value's neighbouring characters."""
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")
    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(ALPHABET)))
    pairs = F.zip_with(F.slice(places, 1, F.length(value) - 1), F.slice(places, 2, F.length(value) - 1), lambda a, b: (a - 1) * len(ALPHABET) + b)
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.element_at(table, pair))


def found_secrets(docs: DataFrame, samples: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                  min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per input row: the id and ``found``, the spans (start, rank, end, kind, value) by start, then kind.

    Spans of known forms are always kept; strings that only the models judge are reported as
    ``random`` where they overlap none of them. ``samples`` (value, is_random) trains the models;
    by default they come from the documents. Null texts have no spans; repeated rows repeat.
    """
    ratios = fit_ratios(samples if samples is not None else labelled_samples(docs, text_col))
    read = docs.select(F.col(id_col), text_of(text_col).alias("_text"))
    known = read.select(id_col, known_spans(F.col("_text")).alias("_known"), spans(F.col("_text"), CANDIDATE, "random").alias("_others"))
    apart = lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
    random = F.filter("_others", lambda s: s["value"].rlike("[A-Za-z]") & apart(s) & (likelihood_ratio(s["value"], ratios) > min_ratio))
    return known.select(id_col, F.array_sort(F.concat("_known", random)).alias("found"))
