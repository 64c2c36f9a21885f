"""Repeatable splits of rating rows.

* ``holdout_split``: a flag from a salted hash of the row key.  No shuffle;
  reruns, reorderings and repartitionings give the same flags.
* ``stratified_split``: an exact-size draw per rating stratum.  Rows are ranked
  inside their stratum by a seeded hash.  A window over each stratum would
  put all rows into at most four tasks, so instead rows are bucketed by the
  first hex digits of the hash, the buckets of each stratum are counted (a
  table bounded by strata x buckets, independent of the data size), and only
  the rows of the single bucket where a stratum's quota ends, refined until
  it is small, are ranked exactly.
* ``equalize_split``: cuts the test half to the size of the training half by
  dropping its highest row ids.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating
from ratecraft.operators.spread import spread
from ratecraft.sources.store import materialize

# Largest number of leading hex digits of the hash that form a bucket (16**5
# buckets), and the number that each refinement of a boundary bucket adds.
BUCKET_HEX_DIGITS = 5
# Rows per bucket aimed for when the bucket size is chosen from the row count.
ROWS_PER_BUCKET = 1000
# Largest number of rows per stratum that the final ranking window may hold.
EDGE_LIMIT = 1_000_000
CUT_SCHEMA = "stratum int, _cut_prefix string, _cut_before bigint, _need bigint, _edge bigint"
# Ranges into which the search for the n-th smallest key divides the keys at a time.
KEY_RANGES = 4096
# Quantiles whose distinct values are the stratum breaks.
STRATUM_QUANTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
# At most len(STRATUM_QUANTILES) - 1 strata.
MAX_STRATA = len(STRATUM_QUANTILES) - 1


def salted_hash(key: str | Column, salt: str | int) -> Column:
    """Hex MD5 of "<salt>:<key>"; the same string in Spark and in SQL engines."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))


def holdout_split(df: DataFrame, fraction: float = 0.1, salt: str = "holdout", key: str = "rating_id") -> DataFrame:
    """``df`` plus is_validation, true for about ``fraction`` of the rows.

    The first eight hex digits of the salted hash, read as a number below
    2**32, are compared with ``fraction * 2**32``.
    """
    place = F.conv(F.substring(salted_hash(key, salt), 1, 8), 16, 10).cast("long")
    return df.withColumn("is_validation", place < F.lit(round(fraction * 2**32)))


def stratum_breaks(df: DataFrame, label: str = "rating") -> tuple[list[float], int]:
    """The inner breaks, i.e. the distinct 0/25/50/75/100% quantiles (linear
    interpolation) without the lowest and highest, and the number of rows.

    One aggregate returns both as a single row, so later steps use them as
    constants instead of recomputing a subquery in every job that reads the draw.
    """
    row = df.agg(
        F.percentile(F.col(label), STRATUM_QUANTILES).alias("q"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    q = sorted(set(row["q"] or []))
    inner = [b for b in q if q[0] < b < q[-1]] if q else []
    return inner, int(row["n"])


def stratum_of(label: Column, breaks: list[float]) -> Column:
    """Stratum j holds labels in (break j-1, break j]; the first also the lowest label.

    The stratum is one plus the number of inner breaks lying strictly below the label.
    """
    below = [F.coalesce(F.lit(float(b)) < label, F.lit(False)).cast("int") for b in breaks]
    return (F.lit(1) + sum(below, F.lit(0))).cast("int")


def bucket_digits(n_rows: int) -> int:
    """Leading hex digits of the hash per bucket: enough for about ROWS_PER_BUCKET
    rows per bucket, at most BUCKET_HEX_DIGITS, so the bucket-count table stays
    far smaller than the rows at any size."""
    digits = 1
    while digits < BUCKET_HEX_DIGITS and 16**digits * ROWS_PER_BUCKET < n_rows:
        digits += 1
    return digits


def _quota(p: float, total: Column) -> Column:
    """ceil(p * total) in exact decimal arithmetic."""
    return F.ceil(F.lit(Decimal(repr(float(p)))) * total).cast("bigint")


def _cumulative_cut(counts: DataFrame, need: Column | None = None) -> DataFrame:
    """Per stratum, the bucket in which its quota is reached, from per-bucket counts.

    ``counts`` holds stratum, _prefix, _count and, when refining a bucket,
    _base (rows of the stratum before that bucket) and _need.  The result has at
    most one row per stratum: stratum, _cut_prefix, _cut_before, _need, _edge.
    """
    by_prefix = Window.partitionBy("stratum").orderBy("_prefix")
    before = F.coalesce(F.sum("_count").over(by_prefix.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cols = [
        "stratum",
        "_prefix",
        "_count",
        (F.col("_base") + before).alias("_before") if "_base" in counts.columns else before.alias("_before"),
        need.alias("_need") if need is not None else F.col("_need"),
    ]
    ranked = counts.select(*cols)
    return ranked.filter(
        (F.col("_before") < F.col("_need")) & (F.col("_before") + F.col("_count") >= F.col("_need"))
    ).select(
        "stratum",
        F.col("_prefix").alias("_cut_prefix"),
        F.col("_before").alias("_cut_before"),
        "_need",
        F.col("_count").alias("_edge"),
    )


def stratified_split(
    df: DataFrame,
    p: float = 0.5,
    seed: int = 42,
    label: str = "rating",
    key: str = "rating_id",
) -> DataFrame:
    """Usable rows of ``df`` plus stratum and is_test.

    Each stratum draws exactly ceil(p * size) rows: those first in the order
    (salted hash, key).  The draw depends only on the seed and the keys.

    Rows are bucketed by the first hex digits of their hash (fewer digits for
    fewer rows); per stratum the bucket counts (a table bounded by strata x
    buckets) locate the bucket in
    which the quota is reached.  While that bucket holds more than EDGE_LIMIT
    rows it is split again by the next digits, so the only window, which ranks
    the rows of the final boundary bucket, never holds more than EDGE_LIMIT
    rows per stratum at any data size.  Each step brings at most MAX_STRATA
    rows to the driver.
    """
    usable = df.filter(is_usable_rating(label))
    breaks, n_rows = stratum_breaks(usable, label)
    rows = spread(usable)
    keyed = rows.select(
        "*",
        stratum_of(F.col(label), breaks).alias("stratum"),
        salted_hash(key, seed).alias("_h"),
    )

    digits = bucket_digits(n_rows)
    counts = keyed.groupBy("stratum", F.substring("_h", 1, digits).alias("_prefix")).agg(
        F.count(F.lit(1)).alias("_count")
    )
    totals = F.sum("_count").over(Window.partitionBy("stratum"))
    cut_rows = _cumulative_cut(counts, _quota(p, totals)).collect()
    while cut_rows and max(r["_edge"] for r in cut_rows) > EDGE_LIMIT and digits + BUCKET_HEX_DIGITS <= 32:
        spark = df.sparkSession
        cut = spark.createDataFrame(cut_rows, CUT_SCHEMA.format(digits=digits))
        inside = keyed.join(F.broadcast(cut), "stratum").filter(F.substring("_h", 1, digits) == F.col("_cut_prefix"))
        digits += BUCKET_HEX_DIGITS
        finer = inside.groupBy("stratum", F.substring("_h", 1, digits).alias("_prefix")).agg(
            F.count(F.lit(1)).alias("_count"), F.first("_cut_before").alias("_base"), F.first("_need").alias("_need")
        )
        cut_rows = _cumulative_cut(finer).collect()

    spark = df.sparkSession
    cut = spark.createDataFrame(cut_rows, CUT_SCHEMA.format(digits=digits))
    # At most MAX_STRATA rows, so the broadcast is bounded.
    joined = keyed.join(F.broadcast(cut.drop("_edge")), "stratum", "left")
    prefix = F.substring("_h", 1, digits)
    on_cut = F.coalesce(prefix == F.col("_cut_prefix"), F.lit(False))

    settled = joined.filter(~on_cut).withColumn("is_test", F.coalesce(prefix < F.col("_cut_prefix"), F.lit(False)))
    edge = (
        joined.filter(on_cut)
        .withColumn("_rn", F.row_number().over(Window.partitionBy("stratum").orderBy("_h", key)))
        .withColumn("is_test", F.col("_cut_before") + F.col("_rn") <= F.col("_need"))
        .drop("_rn")
    )
    return settled.unionByName(edge).drop("_h", "_cut_prefix", "_cut_before", "_need")


def split_complement(split: DataFrame) -> DataFrame:
    """The rows not drawn (the training half)."""
    return split.filter(~F.col("is_test"))


def nth_smallest(df: DataFrame, key: str, n: int) -> int:
    """The ``n``-th smallest value of a whole-number column, counted from 1, without sorting.

    The values are counted in KEY_RANGES equal ranges; the range in which the
    count reaches ``n`` is divided in turn until it holds a single value.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    while low < high:
        width = (high - low) // KEY_RANGES + 1
        inside = df.filter(F.col(key).between(low, high))
        counts = inside.groupBy(F.expr(f"({key} - {low}) div {width}").alias("at")).count().collect()
        for at, count in sorted(counts):
            if n <= count:
                break
            n -= count
        low += at * width
        high = min(high, low + width - 1)
    return low


def equalize_split(split: DataFrame, key: str = "rating_id") -> DataFrame:
    """The drawn rows cut to min(n_test, n_train): those with the smallest ``key``.

    ``split`` is read several times, so pass a stored draw.
    """
    test = split.filter(F.col("is_test"))
    sizes = {row["is_test"]: row["count"] for row in split.groupBy("is_test").count().collect()}
    n_test, keep = sizes.get(True, 0), min(sizes.get(True, 0), sizes.get(False, 0))
    if keep in (0, n_test):
        return test.filter(F.lit(keep > 0))
    return test.filter(F.col(key) <= nth_smallest(test, key, keep))


def experiment_halves(df: DataFrame, p: float = 0.5, seed: int = 42, key: str = "rating_id") -> tuple[DataFrame, DataFrame]:
    """(train, test) halves of the usable rows: the stratified draw cut by equalize_split.

    The draw is computed once and checkpointed, so both halves and every model
    fitted on them read it instead of recomputing it.
    """
    split = materialize(stratified_split(df, p=p, seed=seed, key=key))
    train = split_complement(split).drop("is_test", "stratum")
    test = equalize_split(split, key=key).drop("is_test", "stratum")
    return train, test
