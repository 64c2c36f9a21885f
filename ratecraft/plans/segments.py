"""Groups of users who watch the same genres."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import is_usable_rating

# Profiles that the first centres are sought on, and random starts of that search.
SAMPLE = 4000
STARTS = 100


def genre_profiles(ratings: DataFrame, genres: Sequence[str]) -> DataFrame:
    """``user_id, n, profile``: each user's usable ratings and the share of them that has each of ``genres``.

    Shares are partial sums before the shuffle, so a very busy user costs no
    more than any other.
    """
    parts = F.split("genres", r"\|", -1)
    rows = ratings.where(is_usable_rating("rating") & F.col("user_id").isNotNull()).select("user_id", parts.alias("parts"))
    shares = [F.count_if(F.array_contains("parts", name)) / F.count(F.lit(1)) for name in genres]
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.array(*shares).cast("array<double>").alias("profile"))


def _nearest(users: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``users`` plus ``near``: the squared distance to the nearest centre and its place in ``centres``."""
    each = []
    for place, centre in enumerate(centres):
        squares = F.zip_with("profile", F.array(*[F.lit(float(x)) for x in centre]).cast("array<double>"), lambda x, y: (x - y) * (x - y))
        each.append(F.struct(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x).alias("distance"), F.lit(place).alias("centre")))
    return users.withColumn("near", F.array_min(F.array(*each)))


def _sample(profiles: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``size`` profiles and the ratings that each stands for: all of them, or a repeatable draw that favours busy users."""
    chance = (F.pmod(F.xxhash64("user_id"), F.lit(2**52)) + 0.5) / 2**52
    rows = profiles.select("profile", "n", (F.col("n") / chance).alias("priority")).orderBy(F.desc("priority")).limit(size + 1).collect()
    least = rows[size]["priority"] if len(rows) > size else 0.0
    return np.array([row["profile"] for row in rows[:size]]), np.array([max(row["n"], least) for row in rows[:size]], dtype=float)


def best_centres(points: np.ndarray, weights: np.ndarray, most: int, starts: int = STARTS) -> np.ndarray:
    """Centres of at most ``most`` groups of ``points``: the least weighted spread found from many random starts."""
    random, best, least = np.random.default_rng(0), points[:1], np.inf

    def distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)

    for _ in range(starts):
        # Each further centre is drawn by what a point adds to the spread.
        centres = points[random.choice(len(points), size=1, p=weights / weights.sum())]
        while len(centres) < most and (share := weights * distances(centres).min(1)).sum() > 1e-9:
            centres = np.vstack([centres, points[random.choice(len(points), p=share / share.sum())]])
        before = np.inf
        while True:
            apart = distances(centres)
            member = np.eye(len(centres))[apart.argmin(1)] * weights[:, None]
            spread = float(weights @ apart.min(1))
            if spread >= before * (1 - 1e-6):
                break
            before, total = spread, member.sum(0)[:, None]
            centres = np.where(total > 0, member.T @ points / np.maximum(total, 1e-300), centres)
        if spread < least:
            best, least = centres, spread
    return best


def segment_users(profiles: DataFrame, most: int = 8, sample: int = SAMPLE) -> DataFrame:
    """``profiles`` plus ``segment``, from 1, the one with most ratings first.

    Users are grouped so that the squared distances of their profiles to their
    segment's centre, weighted by ratings, are small.  There are ``most``
    segments, or one per different profile if those are fewer.  A sample gives
    the first centres; they then move over all profiles until that gains less
    than a thousandth.
    """
    wanted = profiles.select("profile").distinct().limit(most).count()
    if not wanted:
        return profiles.withColumn("segment", F.lit(None).cast("int"))
    centres, before = best_centres(*_sample(profiles, sample), most).tolist(), math.inf
    added = F.col("n") * F.col("near.distance")
    means = F.array(*[F.sum(F.col("n") * F.col("profile")[i]) / F.sum("n") for i in range(len(centres[0]))]).cast("array<double>")
    while True:
        near = _nearest(profiles, centres)
        used = near.groupBy("near.centre").agg(
            F.sum("n").alias("n"), means.alias("mean"), F.sum(added).alias("spread"), F.max(F.struct(added.alias("added"), "profile")).alias("farthest")
        ).collect()
        spread = sum(row["spread"] for row in used)
        if len(used) == wanted and spread >= 0.999 * before:
            break
        before, centres = spread, [row["mean"] for row in used]
        if len(used) < wanted:
            # A segment is missing: it starts at the profile that adds most to the spread.
            centres.append(max(row["farthest"] for row in used)["profile"])
            before = math.inf
    order = [row["centre"] for row in sorted(used, key=lambda row: (-row["n"], row["centre"]))]
    number = F.array_position(F.array(*[F.lit(centre) for centre in order]), F.col("near.centre"))
    return near.select("user_id", "n", "profile", number.cast("int").alias("segment"))


def segment_centres(segments: DataFrame, genres: Sequence[str]) -> DataFrame:
    """``segment, genre, share``: the mean share of each genre over the ratings of a segment's users."""
    shares = [F.struct(F.lit(name).alias("genre"), (F.sum(F.col("n") * F.col("profile")[i]) / F.sum("n")).alias("share")) for i, name in enumerate(genres)]
    return segments.groupBy("segment").agg(F.array(*shares).alias("shares")).select("segment", F.inline("shares"))
