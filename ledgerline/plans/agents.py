"""Agent evaluation: score recorded agent runs against ground truth and compare two runs.

A trace holds a run's answer to a question, the tools it called and the question's ground truth.
Scores lie in [0, 1] and are null where the ground truth they need is missing. Correctness is the
token F1 of the answer against the expected answer (the default judge; a model-backed judge can
replace it as a column function); groundedness is the share of answer tokens found in the question
or the expected answer; consistency compares an answer with the run's first answer to the same
question; efficiency and tool selection come from the tool lists and are banded at 0.33 and 0.66.
``evaluate_traces`` scores traces by any Python rule the caller supplies.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import tokens
from ledgerline.operators.relational import broadcast_if_small
from ledgerline.sources.store import TableStore, source_key
from ledgerline.sources.tables import Tables

METRICS = ("correctness", "consistency", "groundedness", "efficiency", "tool_selection")


def token_f1(a: Column, b: Column) -> Column:
    ta, tb = F.array_distinct(tokens(a)), F.array_distinct(tokens(b))
    overlap = F.size(F.array_intersect(ta, tb)).cast("double")
    p = F.try_divide(overlap, F.size(ta).cast("double"))
    r = F.try_divide(overlap, F.size(tb).cast("double"))
    f1 = F.try_divide(2 * p * r, p + r)
    both_empty = (F.size(ta) == 0) & (F.size(tb) == 0)
    return F.when(both_empty, F.lit(1.0)).otherwise(F.coalesce(f1, F.lit(0.0)))


def jaccard(a: Column, b: Column) -> Column:
    a, b = F.array_distinct(F.coalesce(a, F.array().cast("array<string>"))), \
        F.array_distinct(F.coalesce(b, F.array().cast("array<string>")))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def band(score: Column) -> Column:
    """Bands a ratio to 0, 0.33, 0.66 or 1."""
    return (F.when(score >= 0.99, 1.0).when(score >= 0.66, 0.66).when(score >= 0.33, 0.33).otherwise(0.0))


def score_traces(traces: DataFrame, judge: Callable[[Column, Column], Column] = token_f1) -> DataFrame:
    """Five scores per distinct trace."""
    traces = traces.distinct()
    first = (traces.groupBy("run_name", "question_id")
             .agg(F.min_by("answer", F.struct("attempt", "trace_id")).alias("_first")))
    rows = traces.join(first, ["run_name", "question_id"], "left")
    truth = F.col("ground_truth")
    used = F.coalesce("tool_calls", F.array().cast("array<string>"))
    expected = F.coalesce(truth["expected_tools"], F.array().cast("array<string>"))
    words = F.array_distinct(tokens(F.col("answer")))
    context = F.array_distinct(tokens(F.concat_ws(" ", truth["question"], truth["expected_answer"])))
    grounded = F.try_divide(F.size(F.array_intersect(words, context)).cast("double"), F.size(words).cast("double"))
    efficiency = F.when(F.size(used) <= F.size(expected), F.lit(1.0)).otherwise(F.size(expected) / F.size(used))

    def known(score: Column, needed: Column = truth) -> Column:
        return F.when(needed.isNotNull(), score)

    return rows.select(
        "trace_id", "run_name", "question_id", "attempt",
        known(judge(F.col("answer"), truth["expected_answer"]), truth["expected_answer"]).alias("correctness"),
        token_f1(F.col("answer"), F.col("_first")).alias("consistency"),
        known(F.coalesce(grounded, F.lit(1.0))).alias("groundedness"),
        known(band(efficiency)).alias("efficiency"),
        known(band(jaccard(used, expected))).alias("tool_selection"),
        "duration_ms", "status")


Metric = Callable[[Row, Row], float]


def tool_overlap(trace: Row, truth: Row) -> float:
    """Agreement of the tools called with the tools expected, whatever their order or repetition."""
    expected, called = set(truth["expected_tools"] or ()), set(trace["tool_calls"] or ())
    return 2 * len(expected & called) / (len(expected) + len(called)) if expected or called else 1.0


def guarded(metric: Metric) -> Callable[[Row, Row | None], float | None]:
    """The metric with null for a missing ground truth, an error, or a result outside 0 to 1."""
    def score(trace, truth):
        if truth is None:
            return None
        try:
            value = float(metric(trace, truth))
        except Exception:  # a rule supplied by the caller may fail on a row without stopping the run
            return None
        return value if 0.0 <= value <= 1.0 else None
    return score


def evaluate_traces(traces: DataFrame, metric: Metric = tool_overlap) -> DataFrame:
    """One score per distinct trace by a supplied Python rule of (trace, its ground truth)."""
    score = F.udf(guarded(metric), "double")
    distinct = traces.distinct()
    trace = F.struct(*[c for c in traces.columns if c != "ground_truth"])
    return distinct.select("trace_id", "run_name", "question_id", "attempt", score(trace, "ground_truth").alias("score"))


def tool_match(traces: DataFrame) -> Column:
    """``tool_overlap`` as a column; null without a ground truth."""
    none = F.array().cast("array<string>")
    expected, called = (F.array_distinct(F.coalesce(c, none)) for c in (traces["ground_truth"]["expected_tools"], traces["tool_calls"]))
    both = F.size(expected) + F.size(called)
    return F.when(traces["ground_truth"].isNotNull(), F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(expected, called)) / both))


@dataclass(frozen=True)
class RunMetric:
    """A number for each trace, null where it has none, and whether more of it is better."""
    value: Callable[[DataFrame], Column]
    more_is_better: bool = True


RUN_METRICS = {
    "tool_match": RunMetric(tool_match),
    "success": RunMetric(lambda traces: F.coalesce((traces["status"] == "success").cast("double"), F.lit(0.0))),
    "duration_ms": RunMetric(lambda traces: traces["duration_ms"].cast("double"), more_is_better=False),
}


def trace_metrics(traces: DataFrame, metrics: Mapping[str, RunMetric]) -> DataFrame:
    """One row per distinct trace and metric: trace_id, run_name, question_id, attempt, metric, value."""
    traces = traces.distinct()
    values = F.array(*[F.struct(F.lit(name).alias("metric"), m.value(traces).alias("value")) for name, m in metrics.items()])
    return traces.select("trace_id", "run_name", "question_id", "attempt", F.inline(values))


def runs_against_baseline(scores: DataFrame, metrics: Mapping[str, RunMetric], baseline: str, z: float = 1.96) -> DataFrame:
    """Whether each other run beats the baseline beyond chance, per metric.

    A question counts once in a run, by the mean over its attempts. Runs are compared on the questions
    that have a value in both; low and high bound the mean difference with 95 percent confidence."""
    means = scores.groupBy("run_name", "metric", "question_id").agg(F.avg("value").alias("value"))
    old = means.filter(F.col("run_name") == baseline).select("metric", "question_id", F.col("value").alias("old"))
    pairs = means.filter(F.col("run_name") != baseline).join(old, ["metric", "question_id"], "left").withColumn("change", F.col("value") - F.col("old"))
    in_both, n = F.col("change").isNotNull(), F.count("change")
    found = pairs.groupBy("run_name", "metric").agg(
        n.alias("questions"), F.avg(F.when(in_both, F.col("old"))).alias("baseline_mean"), F.avg(F.when(in_both, F.col("value"))).alias("candidate_mean"),
        F.avg("change").alias("difference"), F.when(n > 1, z * F.stddev_samp("change") / F.sqrt(n)).alias("_margin"))
    low, high = F.col("difference") - F.col("_margin"), F.col("difference") + F.col("_margin")
    falling = F.col("metric").isin([name for name, m in metrics.items() if not m.more_is_better])
    verdict = F.when(low > 0, F.when(falling, "worse").otherwise("better")).when(high < 0, F.when(falling, "better").otherwise("worse")).otherwise("unclear")
    return found.select("run_name", "metric", "questions", "baseline_mean", "candidate_mean", "difference", low.alias("low"), high.alias("high"),
                        verdict.alias("verdict"))


def store_evaluation(store: TableStore, scores: DataFrame) -> DataFrame:
    """Store row scores and each run's mean, replacing those of the runs evaluated; returns rows with their run's mean.

    Stored results of other runs are carried over into the new version.
    """
    new = store.write(scores, "latest_scores")
    means = store.write(new.groupBy("run_name").agg(F.avg("score").alias("run_score")), "latest_run_scores")
    for name, rows in (("trace_scores", new), ("run_scores", means)):
        if store.exists(name):
            rows = rows.unionByName(store.read(name).join(means, "run_name", "left_anti"))
        store.write(rows, name)
    return new.join(broadcast_if_small(means), "run_name", "left").select(*scores.columns, "run_score")


def compare_runs(scores: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """Per question and metric: both runs' mean scores and the difference; plus per-metric means
    over all questions (question_id null)."""
    long = scores.filter(F.col("run_name").isin(baseline, candidate)).select(
        "run_name", "question_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("score"))
                            for m in METRICS])).alias("_m"))
    per_q = (long.groupBy("question_id", F.col("_m.metric").alias("metric"))
             .pivot("run_name", [baseline, candidate]).agg(F.avg("_m.score")))
    per_q = per_q.select("question_id", "metric", F.col(baseline).alias("baseline_score"),
                         F.col(candidate).alias("candidate_score"))
    overall = (per_q.groupBy("metric").agg(F.avg("baseline_score").alias("baseline_score"),
                                           F.avg("candidate_score").alias("candidate_score"))
               .select(F.lit(None).cast(per_q.schema["question_id"].dataType).alias("question_id"), "metric",
                       "baseline_score", "candidate_score"))
    both = per_q.unionByName(overall)
    return (both.withColumn("difference", F.col("candidate_score") - F.col("baseline_score"))
            .select(F.lit(baseline).alias("baseline"), F.lit(candidate).alias("candidate"), "*"))


def agent_trace_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_traces(Tables(spark, source_dir).agent_traces)


def compare_eval_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return compare_runs(score_traces(Tables(spark, source_dir).agent_traces), "baseline", "candidate-1")


def supplied_metric_evaluation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, f"agent_evaluation/{source_key(source_dir)}")
    return store_evaluation(store, evaluate_traces(Tables(spark, source_dir).agent_traces, tool_overlap))


def agent_evaluation_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every recorded run, store the scores of traces and runs, and compare each run with the baseline."""
    store = TableStore(spark, f"agent_evaluation/{source_key(source_dir)}")
    scores = store.write(trace_metrics(Tables(spark, source_dir).agent_traces, RUN_METRICS), "trace_metrics")
    store.write(scores.groupBy("run_name", "metric").agg(F.count("value").alias("traces"), F.avg("value").alias("mean")), "run_metrics")
    return store.write(runs_against_baseline(scores, RUN_METRICS, "baseline"), "run_comparison")
