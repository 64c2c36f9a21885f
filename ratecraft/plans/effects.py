"""Additive bias models.

A model predicts ``mu + e_1 + ... + e_k``: ``mu`` is the mean training label
and each stage's effect is, per group of its key columns, the mean of what the
label less ``mu`` and the earlier effects leaves, optionally divided by a
constant and optionally shrunk by a factor for groups rated less often than
the median group (or another quantile).  Each stage is fitted once, in order.  An effect whose key
was not seen in training counts as 0; predictions are not clipped.

``fit_additive`` fits many models at once.  Their stage lists form a prefix
trie, and the trie is fitted level by level: all stages of one level that
share key columns are computed by a single aggregate, and their effects are
attached back to the training rows by a single join, so models that share a
prefix (such as a tuning grid on the last stage) share all of its work.
Effect tables stay distributed; only one-row statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating
from ratecraft.operators.joins import left_join_null_safe
from ratecraft.sources.store import materialize


@dataclass(frozen=True)
class Stage:
    """One effect: group keys, a divisor and an optional support penalty factor.

    The penalty holds for groups with fewer rows than the ``cutoff`` quantile of
    all groups' row counts.
    """

    label: str
    keys: tuple[str, ...]
    divisor: float = 1.0
    penalty: float | None = None
    cutoff: float = 0.5


ITEM = Stage("item", ("movie_id",))
ITEM_PENALIZED = Stage("item_penalized", ("movie_id",), penalty=0.9)
USER = Stage("user", ("user_id",))
USER_PENALIZED = Stage("user_penalized", ("user_id",), penalty=0.9)
GENRES = Stage("genres", ("genres",))
GENRES_USER = Stage("genres_user", ("genres", "user_id"))
GENRES_USER_DAMPED = Stage("genres_user", ("genres", "user_id"), divisor=10.0)
ITEM_YEAR = Stage("item_year", ("movie_id", "rating_year"))

MODEL_ITEM_USER = (ITEM, USER)
MODEL_PENALIZED_ITEM_USER = (ITEM_PENALIZED, USER)
MODEL_USER_GENRE = (ITEM_PENALIZED, USER, GENRES_USER_DAMPED)
MODEL_GENRE = (ITEM_PENALIZED, USER, GENRES)
FINAL_MODEL = MODEL_USER_GENRE

# Key columns of the long form of a model, in order.
LONG_FORM_KEYS = ("movie_id", "user_id", "genres")

# The four candidate models, numbered as they are compared.
CANDIDATE_MODELS = {
    1: MODEL_ITEM_USER,
    2: MODEL_PENALIZED_ITEM_USER,
    3: MODEL_USER_GENRE,
    4: MODEL_GENRE,
}


@dataclass
class _Node:
    ident: int
    stage: Stage
    parent: int | None
    depth: int
    children: list[int] = field(default_factory=list)

    @property
    def column(self) -> str:
        return f"_effect_{self.ident}"


@dataclass
class _Table:
    """The effects of several trie nodes that share key columns and depth."""

    keys: tuple[str, ...]
    df: DataFrame  # keys..., n, one effect column per node
    nodes: list[int]


def by_keys(tables: Sequence[_Table]) -> list[_Table]:
    """``tables`` with those sharing key columns next to each other.

    Each table is attached by a left join on its keys.  When a sort-merge join
    follows another on the same keys, the rows are already partitioned by
    them, so grouping the tables this way shuffles the large side once per
    key set instead of once per table.
    """
    return sorted(tables, key=lambda t: t.keys)


class AdditiveModels:
    """Fitted additive models sharing a training set."""

    def __init__(self, mu: Column, n_train: Column, nodes: dict[int, _Node], tables: list[_Table],
                 paths: dict[str, list[int]], key_types: dict[str, str], stats: DataFrame):
        self.mu = mu
        self.n_train = n_train
        self._nodes = nodes
        self._tables = tables
        self.paths = paths
        self._key_types = key_types
        self._stats = stats

    def _table_of(self, node: int) -> _Table:
        return next(t for t in self._tables if node in t.nodes)

    def effect_table(self, model: str, position: int) -> DataFrame:
        """Stage ``position`` (from 1) of ``model``: its keys, n and effect."""
        node = self._nodes[self.paths[model][position - 1]]
        t = self._table_of(node.ident)
        return t.df.select(*t.keys, "n", F.col(node.column).alias("effect"))

    def attach(self, df: DataFrame, models: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
        """Attach every effect the models use to ``df`` (null where unseen).

        Returns the widened DataFrame and, per model, its effect columns in stage order.
        """
        models = list(models or self.paths)
        needed = {n for m in models for n in self.paths[m]}
        out = df
        for t in by_keys(self._tables):
            cols = [self._nodes[n].column for n in t.nodes if n in needed]
            if cols:
                out = left_join_null_safe(out, t.df.select(*t.keys, *cols), t.keys)
        return out, {m: [self._nodes[n].column for n in self.paths[m]] for m in models}

    def predict(self, df: DataFrame, models: Mapping[str, str] | Sequence[str] | None = None) -> DataFrame:
        """``df`` plus one prediction column per model.

        ``models`` maps model name to output column (a list uses the names as columns).
        A prediction is mu plus every effect of the model, an unseen effect counting 0.
        """
        if models is None:
            models = {m: m for m in self.paths}
        elif not isinstance(models, Mapping):
            models = {m: m for m in models}
        clash = [out for out in models.values() if out in df.columns]
        if clash:
            raise ValueError(f"prediction columns {clash} already exist in the input")
        widened, cols = self.attach(df, list(models))
        effect_cols = sorted({c for cs in cols.values() for c in cs})
        preds = [
            reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols[m]], self.mu).alias(out)
            for m, out in models.items()
        ]
        return widened.select(*[c for c in widened.columns if c not in effect_cols], *preds)

    def long_form(self, model: str) -> DataFrame:
        """The model as rows: stage 0 holds mu and the usable training count, stage k
        one row per key of the k-th stage with its n and effect; unused keys null."""
        all_keys = list(self._key_types)
        parts = [
            self._stats.select(
                F.lit(0).cast("int").alias("stage"),
                *[F.lit(None).cast(self._key_types[k]).alias(k) for k in all_keys],
                F.col("n").cast("bigint").alias("n"),
                F.col("mu").alias("effect"),
            )
        ]
        for pos, node_id in enumerate(self.paths[model], start=1):
            node = self._nodes[node_id]
            t = self._table_of(node_id)
            parts.append(
                t.df.select(
                    F.lit(pos).cast("int").alias("stage"),
                    *[
                        (F.col(k) if k in t.keys else F.lit(None)).cast(self._key_types[k]).alias(k)
                        for k in all_keys
                    ],
                    F.col("n").cast("bigint").alias("n"),
                    F.col(node.column).alias("effect"),
                )
            )
        return reduce(DataFrame.unionByName, parts)


def fit_additive(
    train: DataFrame,
    models: Mapping[str, Sequence[Stage]],
    label: str = "rating",
) -> AdditiveModels:
    """Fit every model in ``models`` (name -> ordered stages) on the usable rows of ``train``.

    Fitting is eager, level by level.  mu and the usable count come back as
    single values; each effect table that a later level needs is written once
    (``materialize``) and every later level joins the training rows with those
    written tables,
    so plans stay linear in the number of levels and no level replays the
    aggregations of earlier ones.  Small tables are broadcast by adaptive
    execution's size check; large ones join by shuffle.
    """
    rows = train.filter(is_usable_rating(label))
    key_cols = sorted({k for stages in models.values() for s in stages for k in s.keys})
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    # Long-form output always carries the usual keys, then any others in use.
    report_keys = [k for k in LONG_FORM_KEYS if k in types] + [k for k in key_cols if k not in LONG_FORM_KEYS]
    key_types = {k: types[k] for k in report_keys}

    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mu")).first()
    n_value, mu_value = int(first["n"]), first["mu"]
    spark = train.sparkSession
    stats = spark.createDataFrame([(n_value, mu_value)], "n bigint, mu double")
    mu = F.lit(mu_value).cast("double")
    n_train = F.lit(n_value).cast("bigint")

    # Build the prefix trie of all stage lists.
    nodes: dict[int, _Node] = {}
    by_path: dict[tuple[Stage, ...], int] = {}
    paths: dict[str, list[int]] = {}
    for name, stages in models.items():
        ids = []
        for depth in range(1, len(stages) + 1):
            prefix = tuple(stages[:depth])
            if prefix not in by_path:
                parent = by_path.get(prefix[:-1]) if depth > 1 else None
                ident = len(nodes)
                nodes[ident] = _Node(ident, prefix[-1], parent, depth)
                if parent is not None:
                    nodes[parent].children.append(ident)
                by_path[prefix] = ident
            ids.append(by_path[prefix])
        paths[name] = ids

    def cum(node: int | None) -> str | None:
        return None if node is None else f"_cum_{node}"

    tables: list[_Table] = []
    max_depth = max((n.depth for n in nodes.values()), default=0)
    base = rows.select(*key_cols, (F.col(label) - mu).alias("_r"))
    # Written tables whose nodes have children, in level order.
    carried: list[_Table] = []

    def path_of(node: _Node) -> list[_Node]:
        out = []
        cur_node: _Node | None = node
        while cur_node is not None:
            out.append(cur_node)
            cur_node = nodes[cur_node.parent] if cur_node.parent is not None else None
        return out[::-1]

    for depth in range(1, max_depth + 1):
        level = [n for n in nodes.values() if n.depth == depth]
        # Training rows with the running effect of every parent of this level.
        cur = base
        for t in by_keys(carried):
            cols = [nodes[i].column for i in t.nodes if nodes[i].children]
            cur = left_join_null_safe(cur, t.df.select(*t.keys, *cols), t.keys)
        parents = sorted({n.parent for n in level if n.parent is not None})
        for p in parents:
            terms = [F.coalesce(F.col(a.column), F.lit(0.0)) for a in path_of(nodes[p])]
            cur = cur.withColumn(cum(p), reduce(lambda a, b: a + b, terms))

        groups: dict[tuple[str, ...], list[_Node]] = {}
        for n in level:
            groups.setdefault(n.stage.keys, []).append(n)
        for keys, members in groups.items():
            def residual(n: _Node) -> Column:
                c = cum(n.parent)
                return F.col("_r") if c is None else F.col("_r") - F.col(c)

            agg = cur.groupBy(*keys).agg(
                F.count(F.lit(1)).alias("n"),
                *[F.avg(residual(n)).alias(f"_raw_{n.ident}") for n in members],
            )
            cutoffs = {
                q: agg.select(F.percentile(F.col("n").cast("double"), q)).scalar()
                for q in sorted({n.stage.cutoff for n in members if n.stage.penalty is not None})
            }

            def effect(n: _Node) -> Column:
                e = F.col(f"_raw_{n.ident}")
                if n.stage.divisor != 1.0:
                    e = e / F.lit(float(n.stage.divisor))
                if n.stage.penalty is not None:
                    e = e * F.when(F.col("n") < cutoffs[n.stage.cutoff], F.lit(float(n.stage.penalty))).otherwise(F.lit(1.0))
                return e.alias(n.column)

            fitted = agg.select(*keys, "n", *[effect(n) for n in members])
            has_children = any(n.children for n in members)
            # A table that later levels join is written once; a leaf table is
            # only read by predictions and stays a lazy aggregate.
            table = _Table(keys, materialize(fitted) if has_children else fitted, [n.ident for n in members])
            tables.append(table)
            if has_children:
                carried.append(table)

    return AdditiveModels(mu, n_train, nodes, tables, paths, key_types, stats)


def rmse_columns(label: str, predictions: Mapping[str, str]) -> list[Column]:
    """Aggregate columns: the RMSE of each prediction column over usable labels."""
    ok = is_usable_rating(label)
    return [
        F.sqrt(F.avg(F.when(ok, (F.col(p) - F.col(label)) ** 2))).alias(name)
        for name, p in predictions.items()
    ]
