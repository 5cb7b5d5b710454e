"""Governed metrics: named dimensions and metrics over related tables.

A model declares tables with their grain, many-to-one relationships between them,
dimensions (an expression on one table) and metrics (an aggregate on one table). A query
aggregates each table's metrics at that table's own grain after joining only the parents
it needs for the requested dimensions, then full-joins the per-table results on the
dimensions. A metric is never repeated by a join to a finer table, so adding a metric of
another table leaves the others unchanged. A dimension that a table cannot reach through
many-to-one relationships is rejected rather than silently fanned out.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Table:
    """A table with one row per primary key. With ``parent`` and ``items`` it is no table of its own but a
    list of structs in each parent row; elements repeated identically within a list count once."""
    name: str
    primary_key: tuple[str, ...] = ()
    description: str = ""
    parent: str | None = None
    items: str | None = None


@dataclass(frozen=True)
class Relationship:
    """``child`` rows point at one ``parent`` row through ``keys`` (child column, parent column)."""
    child: str
    parent: str
    keys: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Dimension:
    name: str
    table: str
    expr: str
    description: str = ""


@dataclass(frozen=True)
class Metric:
    name: str
    table: str
    expr: str
    description: str = ""
    fill: object | None = None  # value when the metric's table has no row for a group (e.g. 0 for counts)
    cast: str | None = None
    needs: tuple[str, ...] = ()  # parent tables (many-to-one) whose columns the expression reads


class UnreachableDimension(ValueError):
    pass


@dataclass
class MetricModel:
    name: str
    tables: Sequence[Table]
    relationships: Sequence[Relationship] = ()
    dimensions: Sequence[Dimension] = ()
    metrics: Sequence[Metric] = ()
    description: str = ""
    _dims: dict = field(init=False, repr=False)
    _mets: dict = field(init=False, repr=False)

    def __post_init__(self):
        self._dims = {d.name: d for d in self.dimensions}
        self._mets = {m.name: m for m in self.metrics}
        self._tables = {t.name: t for t in self.tables}

    @staticmethod
    def from_yaml(text: str) -> "MetricModel":
        """A model from its YAML definition, whose lists and keys are named as the classes here.

        A relationship's keys are [child column, parent column] pairs. Unknown keys, and tables that
        nothing defines, are errors."""
        import yaml

        given = yaml.safe_load(text)
        tupled = lambda value: tuple(map(tupled, value)) if isinstance(value, list) else value
        kinds = {"tables": Table, "relationships": Relationship, "dimensions": Dimension, "metrics": Metric}
        parts = {kind: [cls(**{k: tupled(v) for k, v in item.items()}) for item in given.pop(kind, None) or []] for kind, cls in kinds.items()}
        model = MetricModel(**given, **parts)
        used = {x.table for x in (*model.dimensions, *model.metrics)} | {t.parent for t in model.tables if t.parent}
        used |= {name for r in model.relationships for name in (r.child, r.parent)}
        if unknown := sorted(used - set(model._tables)):
            raise ValueError(f"model {model.name}: undefined tables {unknown}")
        return model

    def describe(self, spark: SparkSession) -> DataFrame:
        """The model's definitions as a table: kind, name, table, expression, description."""
        rows = [("table", t.name, t.name, ",".join(t.primary_key), t.description) for t in self.tables]
        rows += [("relationship", f"{r.child}->{r.parent}", r.child,
                  " AND ".join(f"{c} = {r.parent}.{p}" for c, p in r.keys), "") for r in self.relationships]
        rows += [("dimension", d.name, d.table, d.expr, d.description) for d in self.dimensions]
        rows += [("metric", m.name, m.table, m.expr, m.description) for m in self.metrics]
        return spark.createDataFrame(rows, "kind string, name string, table_name string, expression string, "
                                           "description string")

    def _parent_path(self, start: str, target: str) -> list[Relationship] | None:
        """Many-to-one path of relationships from ``start`` up to ``target`` (breadth first)."""
        frontier = [(start, [])]
        seen = {start}
        while frontier:
            node, path = frontier.pop(0)
            if node == target:
                return path
            inside = [Relationship(t.name, t.parent, ()) for t in self.tables if t.parent]
            for r in (*self.relationships, *inside):
                if r.child == node and r.parent not in seen:
                    seen.add(r.parent)
                    frontier.append((r.parent, path + [r]))
        return None

    def bind(self, frames: Mapping[str, DataFrame]) -> "BoundModel":
        return BoundModel(self, dict(frames))


class BoundModel:
    def __init__(self, model: MetricModel, frames: dict[str, DataFrame]):
        self.model = model
        self.frames = frames

    def _base(self, table: str, dim_tables: set[str], numbered: Collection[str] = ()) -> DataFrame:
        """The table joined to every parent it needs, each column prefixed by its table name.

        The rows of a ``numbered`` parent that share a key are numbered from 1 in its column ``copy``."""
        tables = self.model._tables

        def prefixed(name: str) -> DataFrame:
            own = tables[name]
            if own.parent:  # the rows of a list carry their parent's columns, so they need no join
                held = prefixed(own.parent)
                rows = held.select("*", F.explode(F.array_distinct(f"{own.parent}__{own.items}")).alias("_item"))
                fields = rows.schema["_item"].dataType.names
                return rows.select(*held.columns, *[F.col(f"_item.{c}").alias(f"{name}__{c}") for c in fields])
            df = self.frames[name]
            return df.select(*[F.col(c).alias(f"{name}__{c}") for c in df.columns])

        base, home = prefixed(table), table
        joined = {table}
        while tables[table].parent:
            table = tables[table].parent
            joined.add(table)
        own, links = sorted(joined), {}
        for target in sorted(dim_tables - joined):
            path = self.model._parent_path(home, target)
            if path is None:
                raise UnreachableDimension(f"table {target} is not reachable many-to-one from {home}")
            for r in path:
                if r.parent not in joined:
                    links.setdefault(r.child, []).append(r)
                    joined.add(r.parent)

        def with_parents(rows: DataFrame, names: Sequence[str]) -> DataFrame:
            """Parents get their own parents first, so that the finest rows are shuffled once per direct parent.
            Those that bring others along come last, as their many columns need not be shuffled again."""
            for r in sorted((r for name in names for r in links.get(name, ())), key=lambda r: r.parent in links):
                cond = reduce(lambda a, b: a & b,
                              [F.col(f"{r.child}__{c}") == F.col(f"{r.parent}__{p}") for c, p in r.keys])
                parent = prefixed(r.parent)
                if r.parent in numbered:
                    keys = [f"{r.parent}__{p}" for _, p in r.keys]
                    copies = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
                    parent = parent.dropna(subset=keys).withColumn(f"{r.parent}__copy", copies)
                rows = rows.join(with_parents(parent, [r.parent]), cond, "left")
            return rows

        return with_parents(base, own)

    @staticmethod
    def _qualify(expr: str, tables: Sequence[str]) -> str:
        """Rewrite ``table.column`` references to the prefixed column names."""
        out = expr
        for t in tables:
            out = re.sub(rf"\b{re.escape(t)}\.(?=[A-Za-z_])", f"{t}__", out)
        return out

    def query(self, dimensions: Sequence[str] = (), metrics: Sequence[str] = (),
              where: str | None = None, where_tables: Sequence[str] = ()) -> DataFrame:
        """Metrics grouped by dimensions. ``where`` is SQL over ``table.column`` names, applied
        before aggregation; it may use columns of unselected dimensions' tables (``where_tables``)."""
        m = self.model
        dims = [m._dims[d] for d in dimensions]
        mets = [m._mets[x] for x in metrics]
        table_names = [t.name for t in m.tables]
        dim_tables = {d.table for d in dims} | set(where_tables)
        if not mets:
            if not dims:
                raise ValueError("a query needs dimensions or metrics")
            home = dims[0].table
            base = self._base(home, dim_tables)
            if where:
                base = base.filter(F.expr(self._qualify(where, table_names)))
            return (base.groupBy(*[F.expr(self._qualify(d.expr, table_names)).alias(d.name) for d in dims])
                        .agg(F.count(F.lit(1)).alias("row_count")))
        per_table: dict[str, list[Metric]] = {}
        for x in mets:
            per_table.setdefault(x.table, []).append(x)
        results = []
        for table, tmets in per_table.items():
            base = self._base(table, dim_tables | {t for x in tmets for t in x.needs})
            if where:
                base = base.filter(F.expr(self._qualify(where, table_names)))
            keys = [F.expr(self._qualify(d.expr, table_names)).alias(d.name) for d in dims]
            aggs = [F.expr(self._qualify(x.expr, table_names)).alias(x.name) for x in tmets]
            results.append(base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs))
        out = results[0]
        names = [d.name for d in dims]
        for nxt in results[1:]:
            if not names:
                out = out.crossJoin(nxt)
                continue
            r = nxt.select(*[F.col(n).alias(f"_r_{n}") if n in names else F.col(n) for n in nxt.columns])
            cond = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_r_{n}")) for n in names])
            out = out.join(r, cond, "full").select(
                *[F.coalesce(F.col(n), F.col(f"_r_{n}")).alias(n) for n in names],
                *[c for c in out.columns if c not in names], *[c for c in nxt.columns if c not in names])
        return out.select(*names, *[self._finished(x) for x in mets])

    def query_sets(self, sets: Sequence[Sequence[str]], metrics: Sequence[str]) -> DataFrame:
        """One table's metrics by each of several sets of dimensions, from one pass over its joined rows.

        ``set`` numbers the sets from 0; a row's dimensions outside its set are null. Each set's rows are those
        that ``query`` returns for it. Counts of distinct values are better asked by ``query``, as here every
        value would be shuffled once per set."""
        m = self.model
        dims = [m._dims[d] for d in dict.fromkeys(d for dimensions in sets for d in dimensions)]
        mets = [m._mets[x] for x in metrics]
        if len({x.table for x in mets}) != 1 or not all(sets):
            raise ValueError("sets of dimensions need metrics of one table, and none may be empty")
        home, table_names = mets[0].table, [t.name for t in m.tables]
        needs = {t for x in mets for t in x.needs}
        joined = [{r.parent for t in needs | {m._dims[d].table for d in s} for r in m._parent_path(home, t) or ()} for s in sets]
        # Parents whose key repeats multiply rows, but only for the sets that need them: the others take the first copy.
        partly = sorted(set().union(*joined) - set.intersection(*joined))
        base = self._base(home, needs | {d.table for d in dims}, partly)
        single = lambda tables: reduce(lambda a, b: a & b, [F.coalesce(f"{t}__copy", F.lit(1)) == 1 for t in tables], F.lit(True))
        numbers = F.array(*[F.when(single(t for t in partly if t not in tables), F.lit(i)) for i, tables in enumerate(joined)])
        rows = base.select("*", F.explode(F.array_compact(numbers)).alias("set"))
        keys = [F.when(F.col("set").isin([i for i, s in enumerate(sets) if d.name in s]), F.expr(self._qualify(d.expr, table_names)))
                .alias(d.name) for d in dims]
        out = rows.groupBy("set", *keys).agg(*[F.expr(self._qualify(x.expr, table_names)).alias(x.name) for x in mets])
        return out.select("set", *[d.name for d in dims], *[self._finished(x) for x in mets])

    @staticmethod
    def _finished(metric: Metric) -> Column:
        """A metric's column with its fill value and type."""
        c = F.col(metric.name)
        if metric.fill is not None:
            c = F.coalesce(c, F.lit(metric.fill))
        return (c.cast(metric.cast) if metric.cast else c).alias(metric.name)


@dataclass(frozen=True)
class MetricRequest:
    """Metrics by up to two dimensions; ``where`` is SQL over ``table.column`` names, applied before aggregation."""
    dimensions: Sequence[str]
    metrics: Sequence[str]
    where: str | None = None


def answered(model: BoundModel, requests: Sequence[MetricRequest]) -> tuple[DataFrame, DataFrame]:
    """(answers, refusals) to several requests, numbered from 1.

    Answers are one long table: request_id, dimension_1, dimension_2, metric, value. A request that
    names something unknown or a dimension that its metrics can't be grouped by is refused with the
    reason and stops no other."""
    spark = next(iter(model.frames.values())).sparkSession
    answers, refused = [], []
    for number, request in enumerate(requests, 1):
        filtered = [t.name for t in model.model.tables if re.search(rf"\b{re.escape(t.name)}\.", request.where or "")]
        unknown = sorted({*request.dimensions} - set(model.model._dims) | {*request.metrics} - set(model.model._mets))
        try:
            if unknown or len(request.dimensions) > 2 or not request.metrics:
                raise ValueError(f"unknown: {unknown}" if unknown else "a request has one metric or more and at most two dimensions")
            found = model.query(request.dimensions, request.metrics, request.where, filtered)
        except (ValueError, AnalysisException) as reason:
            refused.append((number, str(reason).splitlines()[0]))
            continue
        names = [F.col(d).cast("string") for d in request.dimensions] + [F.lit(None).cast("string")] * (2 - len(request.dimensions))
        values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in request.metrics])
        answers.append(found.select(F.lit(number).alias("request_id"), names[0].alias("dimension_1"), names[1].alias("dimension_2"), F.inline(values)))
    empty = spark.createDataFrame([], "request_id int, dimension_1 string, dimension_2 string, metric string, value double")
    return reduce(DataFrame.unionByName, answers, empty), spark.createDataFrame(refused, "request_id int, reason string")
