"""The feed jobs restart from saved progress and count every event once."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from ratecraft.sources.store import input_tag
from ratecraft.sources.tables import load_feed


def expected(con, sql):
    return sorted(con.execute(sql).fetchall())


@pytest.fixture(scope="module")
def feed_parts(spark, sf001):
    """The feed split into two delivery files; the second repeats part of the first."""
    rows = load_feed(spark, sf001).orderBy("received_at", "event_id").collect()
    half = len(rows) // 2
    folder = tempfile.mkdtemp(prefix="feed-")
    schema = load_feed(spark, sf001).schema
    first, second = rows[:half], rows[half:] + rows[: half // 10]
    return folder, schema, first, second


def deliver(spark, folder, schema, rows, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_" + name))
    src = os.path.join(folder, "_" + name)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, part), os.path.join(folder, f"rating_feed-{name}.parquet"))


# Made-up events: the second delivery repeats event 1, deletes the rating of event 2 and brings one two days late.
DAY = 86_400
FIRST = [
    (1, 7, 10, "rate", 4.0, 100, datetime(1970, 1, 1, 1)),
    (2, 7, 11, "rate", 3.0, 200, datetime(1970, 1, 1, 1)),
]
SECOND = [
    FIRST[0],
    (3, 7, 11, "delete", None, DAY + 5, datetime(1970, 1, 2, 1)),
    (4, 8, 10, "rate", 2.5, 300, datetime(1970, 1, 3, 1)),
]


def test_tags_of_remote_paths_do_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    before = input_tag("s3a://bucket/feed"), input_tag("feed")
    monkeypatch.chdir(tmp_path)
    assert input_tag("s3a://bucket/feed") == before[0]
    assert input_tag("feed") != before[1]
