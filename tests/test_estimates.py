"""Test that approximate queries stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import rows
from tests.support.compare import query_rows, collect_rows
from tests.support.folders import DataFolder
from tracklake.plans.estimates import queries


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Create a multi-file dataset whose ID cardinality is too high for any sketch to be exact."""
    rng = random.Random(7)
    folder = DataFolder(tmp_path_factory.mktemp("crowded"))
    for _ in range(4):
        artists = [int(rng.paretovariate(0.12)) for _ in range(40_000)]
        folder.add(
            song=[
                rows.song(
                    f"s{rng.randrange(200_000)}",
                    rng.randrange(30),
                    artist_id=f"r{number}",
                    duration_ms=rng.randrange(400_000),
                )
                for number in artists
            ]
        )
    return folder.path


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, ids):
    exact = len(set(ids) - {None})
    return abs(estimate - exact) <= (max(0.05 * exact, 3) if exact else 0)


def test_daily_reach(spark, data_dir):
    ids = defaultdict(list)
    for entity in ("song", "album", "artist"):
        for day, key in query_rows(
            data_dir, f"SELECT snapshot_at::DATE, {entity}_id FROM song"
        ):
            ids[day, entity].append(key)
    result = collect_rows(queries.approx_daily_reach(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(ids)
    for day, entity, row_count, distinct_day, distinct_7d in result:
        ids_7d = [
            key
            for lag in range(7)
            for key in ids.get((day - timedelta(lag), entity), [])
        ]
        assert row_count == sum(key is not None for key in ids[day, entity])
        assert is_close(distinct_day, ids[day, entity]) and is_close(
            distinct_7d, ids_7d
        )


def test_artist_contributions(spark, data_dir):
    query = "SELECT artist_id, list(song_id), list(snapshot_id) FROM song GROUP BY ALL"
    exact = {key: ids for key, *ids in query_rows(data_dir, query) if key is not None}
    result = collect_rows(queries.approx_artist_contributions(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(exact)
    for artist_id, row_count, song_count, snapshot_count in result:
        songs, snapshots = exact[artist_id]
        assert row_count == len(songs)
        assert is_close(song_count, songs) and is_close(snapshot_count, snapshots)


def test_track_quantiles(spark, data_dir):
    groups = {
        (week, metric): values
        for metric in ("duration_ms", "popularity")
        for week, values in query_rows(
            data_dir,
            f"""SELECT date_trunc('week', snapshot_at)::DATE, list({metric} ORDER BY {metric})
                FROM song WHERE {metric} IS NOT NULL GROUP BY ALL""",
        )
    }
    result = collect_rows(queries.approx_track_quantiles(spark, data_dir))
    expected_keys = [(*group, p) for group in groups for p in (5, 25, 50, 75, 95, 99)]
    assert sorted(row[:3] for row in result) == sorted(expected_keys)
    for week, metric, percentile, count, estimate in result:
        values = groups[week, metric]
        lower = bisect_left(values, estimate)
        upper = bisect_right(values, estimate)
        assert count == len(values) and lower < upper
        assert (
            lower <= (percentile + 1) / 100 * count
            and upper >= (percentile - 1) / 100 * count
        )


def test_frequent_artists(spark, data_dir):
    exact = Counter(
        key for (key,) in query_rows(data_dir, "SELECT artist_id FROM song")
    )
    del exact[None]
    total = exact.total()
    result = collect_rows(queries.approx_frequent_artists(spark, data_dir))
    assert {key for key, count in exact.items() if count >= 0.005 * total} <= {
        r[0] for r in result
    }
    for artist_id, estimate, total_rows in result:
        assert total_rows == total and exact[artist_id] >= 0.0025 * total
        assert abs(estimate - exact[artist_id]) <= 0.0025 * total
