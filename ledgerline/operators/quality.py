"""Table contracts: typed columns, NOT NULL, length limits and named CHECK rules.

A contract is an immutable value; ``add_rule`` and ``drop_rule`` return a new one. Checking
is one projection over the rows: each rule becomes a column expression and only a rule that
evaluates to FALSE is broken (a NULL operand passes, as with SQL CHECK constraints).

Typed loads (``typed_load``) parse raw text into the contract's types, and route every row
either to the accepted side or to the error side with the first failing column, an error
code and the raw payload, so accepted plus rejected always equals the input.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL, CAST, LENGTH, CHECK = "NOT_NULL", "CAST", "LENGTH", "CHECK"

_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


@dataclass(frozen=True)
class Rule:
    """A named CHECK rule; ``predicate`` is Spark SQL over the table's columns."""
    name: str
    predicate: str

    def broken(self) -> Column:
        """True only where the predicate is FALSE (NULL passes)."""
        return F.coalesce(~F.expr(self.predicate), F.lit(False))


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str                      # bigint, string, date, decimal(p,s), double, boolean
    nullable: bool = True
    max_length: int | None = None  # characters, for text


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...] = ()
    rules: tuple[Rule, ...] = ()

    def add_rule(self, rule: Rule) -> "TableContract":
        if any(r.name == rule.name for r in self.rules):
            raise ValueError(f"rule {rule.name} already exists on {self.name}")
        return replace(self, rules=self.rules + (rule,))

    def drop_rule(self, name: str) -> "TableContract":
        if not any(r.name == name for r in self.rules):
            raise KeyError(f"no rule {name} on {self.name}")
        return replace(self, rules=tuple(r for r in self.rules if r.name != name))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Table name, rule name and clause of every rule, NOT NULL columns included."""
        rows = [(self.name, f"{c.name}_not_null", f"{c.name} IS NOT NULL") for c in self.columns if not c.nullable]
        rows += [(self.name, r.name, r.predicate) for r in self.rules]
        return spark.createDataFrame(rows, "table_name string, rule_name string, predicate string")


# --------------------------------------------------------------------------- rule checks

def broken_rules(rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes all)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())


def check(df: DataFrame, contract: TableContract, out_col: str = "broken_rules") -> DataFrame:
    return df.withColumn(out_col, broken_rules(contract.rules))


def rule_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per rule: its predicate, rows violating it and rows checked (a single scan)."""
    aggs = [F.count_if(r.broken()).alias(f"_v{i}") for i, r in enumerate(contract.rules)]
    totals = df.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    stack = ", ".join(f"'{r.name}', '{r.predicate.replace(chr(39), chr(39) * 2)}', _v{i}"
                      for i, r in enumerate(contract.rules))
    return totals.selectExpr(
        f"stack({len(contract.rules)}, {stack}) as (rule_name, predicate, violations)", "_n as checked_rows"
    ).select("rule_name", "predicate", F.col("violations").cast("bigint"), F.col("checked_rows").cast("bigint"))


def split_by_rules(df: DataFrame, contract: TableContract) -> tuple[DataFrame, DataFrame]:
    """(passing rows, violating rows with the array of broken rule names)."""
    checked = check(df, contract)
    clean = checked.filter(F.size("broken_rules") == 0).drop("broken_rules")
    bad = checked.filter(F.size("broken_rules") > 0)
    return clean, bad


# --------------------------------------------------------------------------- typed loads

def _parse(name: str, spec: ColumnSpec) -> tuple[Column, Column]:
    """(typed value, cast failed) for one raw text column."""
    t = spec.type.lower()
    raw = F.col(name)
    ref = f"`{name}`"
    if t in ("bigint", "long", "int", "integer"):
        value = F.when(F.trim(raw).rlike(_WHOLE), F.expr(f"try_cast(trim({ref}) as {t})"))
    elif t.startswith("decimal"):
        value = F.when(raw.rlike(_DECIMAL), F.expr(f"try_cast({ref} as {t})"))
    elif t == "date":
        value = F.when(raw.rlike(_ISO_DATE), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date"))
    elif t in ("double", "boolean"):
        value = F.expr(f"try_cast({ref} as {t})")
    else:
        value = raw.cast("string")
    failed = raw.isNotNull() & value.isNull()
    return value, failed


def typed_load(raw: DataFrame, contract: TableContract, raw_prefix: str = "raw_",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse raw text columns into the contract's types, checking columns in contract order.

    One output row per input row: ``keep`` columns, ``raw_<col>`` values, ``accepted``,
    ``error_code`` (NOT_NULL, CAST, LENGTH or CHECK) and ``error_column`` of the first failure,
    and the typed values (null when rejected)."""
    code = F.lit(None).cast("string")
    column = F.lit(None).cast("string")
    typed = {}
    failures = []
    for spec in contract.columns:
        rawc = F.col(spec.name)
        value, cast_failed = _parse(spec.name, spec)
        typed[spec.name] = value
        checks = []
        if not spec.nullable:
            checks.append((rawc.isNull(), NOT_NULL))
        checks.append((cast_failed, CAST))
        if spec.max_length is not None:
            checks.append((F.coalesce(F.char_length(rawc) > spec.max_length, F.lit(False)), LENGTH))
        failures.append((spec.name, checks))
    # first failing column decides; within a column the checks go in the order above
    for name, checks in reversed(failures):
        for cond, err in reversed(checks):
            code = F.when(cond, F.lit(err)).otherwise(code)
            column = F.when(cond, F.lit(name)).otherwise(column)
    staged = raw.select(*keep, *[F.col(s.name).alias(f"{raw_prefix}{s.name}") for s in contract.columns],
                        code.alias("error_code"), column.alias("error_column"),
                        *[typed[s.name].alias(f"_typed_{s.name}") for s in contract.columns])
    if contract.rules:
        rule_broken = reduce(lambda a, b: a | b, [
            F.coalesce(~F.expr(_retarget(r.predicate, contract)), F.lit(False)) for r in contract.rules])
        first_rule = F.element_at(F.filter(F.array(*[
            F.when(F.coalesce(~F.expr(_retarget(r.predicate, contract)), F.lit(False)), F.lit(r.name))
            for r in contract.rules]), lambda x: x.isNotNull()), 1)
        staged = staged.withColumns({
            "error_column": F.when(F.col("error_code").isNull() & rule_broken, first_rule)
                             .otherwise(F.col("error_column")),
            "error_code": F.when(F.col("error_code").isNull() & rule_broken, F.lit(CHECK))
                           .otherwise(F.col("error_code")),
        })
    accepted = F.col("error_code").isNull()
    return staged.select(
        *keep, *[f"{raw_prefix}{s.name}" for s in contract.columns],
        accepted.alias("accepted"), "error_code", "error_column",
        *[F.when(accepted, F.col(f"_typed_{s.name}")).alias(s.name) for s in contract.columns])


def _retarget(predicate: str, contract: TableContract) -> str:
    """Point a rule's column names at the staged typed columns."""
    out = predicate
    for s in contract.columns:
        out = re.sub(rf"\b{re.escape(s.name)}\b", f"_typed_{s.name}", out)
    return out


def error_records(checked: DataFrame, contract: TableContract, load_time_col: str = "loaded_at",
                  raw_prefix: str = "raw_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Error-table rows for the rejected side of ``typed_load``: time, code, message, column and
    the full raw payload as JSON with nulls kept."""
    raw_cols = [f"{raw_prefix}{s.name}" for s in contract.columns]
    payload = F.to_json(F.struct(*[F.col(c).alias(c[len(raw_prefix):]) for c in raw_cols]),
                        {"ignoreNullFields": "false"})
    message = F.concat_ws(" ", F.col("error_code"), F.lit("on column"), F.col("error_column"))
    return checked.filter(~F.col("accepted")).select(
        *keep, F.col(load_time_col).alias("error_timestamp"), "error_code", "error_column",
        message.alias("error_message"), payload.alias("error_data"), *raw_cols)
