"""Statistics, serving catalog and drift: against SQL, and by their laws."""

from __future__ import annotations

import random

import pytest

from reelkit.operators.drift import feature_drift
from reelkit.operators.upkeep import MovieStatsTable
from reelkit.session import fresh_work_dir


def test_any_order_and_replay_of_batches_gives_the_same_statistics(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(4), rng.choice([1, 2, 3, None]), rng.choice([0.5, 3.0, 5.0, 7.0, None]), rng.choice([1, 2, 3, None]), None)
            for _ in range(120)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint, loaded_at timestamp_ntz")
    parts = [spark.createDataFrame(rows[k::3], df.schema) for k in range(3)]
    found = []
    for order in ([df], parts, [parts[2], parts[0], parts[2], parts[1], parts[0]]):
        folder = fresh_work_dir(spark, "stats_test")
        for part in order:
            table = MovieStatsTable(spark, folder)  # found anew each time, as after a restart
            table.merge(part)
            falls = table.moved(table.version - 1).where("new_count < old_count")
            assert falls.isEmpty()
        found.append(sorted(map(tuple, table.totals().collect())))
    latest = {}
    for user, movie, rating, ts, _ in rows:
        if None not in (movie, rating, ts) and rating <= 5:
            latest[user, movie] = max(latest.get((user, movie), (0, 0)), (ts, rating))
    want = sorted((m, sum(k[1] == m for k in latest), int(sum(2 * v[1] for k, v in latest.items() if k[1] == m)))
                  for m in {k[1] for k in latest})
    assert found == [want] * 3


def test_a_stopped_merge_is_repeated(spark):
    rows = spark.createDataFrame([(1, 1, 3.0, 1, None)], "user_id bigint, movie_id bigint, rating double, ts bigint, loaded_at timestamp_ntz")
    folder = fresh_work_dir(spark, "stats_test")
    rows.write.parquet(f"{folder}/changes/000001")  # left by a merge that never wrote its totals
    table = MovieStatsTable(spark, folder)
    assert table.version == 0 and table.merge(rows) == 1 and [tuple(r) for r in table.totals().collect()] == [(1, 1, 6)]


FEATURES = "year double, runtime double, cast_size int, genres array<string>"


def test_drift_where_a_side_has_no_values_or_no_rows(spark):
    left = spark.createDataFrame([(None, 90.0, 1, ["A"]), (None, 110.0, 1, ["A", "B"])], FEATURES)
    right = spark.createDataFrame([(2000.0, 90.0, 3, []), (2001.0, None, 3, [])], FEATURES)
    got = {r.feature: tuple(r)[1:] for r in feature_drift(left, right).collect()}
    assert got == {"year": (None, 2000.5, 1.0, 0.0, None), "runtime": (100.0, 90.0, 0.0, 0.5, 0.5),
                   "cast_size": (1.0, 3.0, 0.0, 0.0, 1.0), "genre:A": (1.0, 0.0, 0.0, 0.0, 1.0), "genre:B": (0.5, 0.0, 0.0, 0.0, 0.5)}
    empty = feature_drift(left, right.limit(0)).where("feature = 'genre:A'").first()
    assert (empty.catalog_mean, empty.request_mean, empty.request_missing, empty.distance) == (1.0, None, None, None)
