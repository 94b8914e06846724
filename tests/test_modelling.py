"""Test features against hand-computed values, and models for holdout accuracy and data leakage."""

import math
import random
from collections import Counter
from itertools import combinations
from statistics import correlation, fmean, pstdev, pvariance

import pytest
from pyspark.sql.functions import col, concat, explode, lit, sequence, to_date, when

from tests.support import rows
from tests.support.compare import assert_same_rows, query_rows, collect_rows
from tests.support.frames import get_executed_plan, create_df
from tests.support.odd_data import EdgeCaseDataGenerator
from tracklake.operators.sql import CURRENT_SONGS, SNAPSHOT_SONGS
from tracklake.plans.maintenance.queries import current_catalog
from tracklake.plans.modelling import (
    curation,
    examples,
    features,
    forecast,
    queries,
    sql,
)
from tracklake.plans.modelling.encoding import FeatureEncoding
from tracklake.plans.modelling.forest import ForestSize, PopularityModel
from tracklake.plans.modelling.validation import cross_validate
from tracklake.registry import JOBS
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables
from tracklake.streaming.queries import stream_score_songs

TINY_FOREST = ForestSize(trees=3, max_depth=3)
LABELLED_SONGS = (
    f"SELECT song_id, popularity FROM {CURRENT_SONGS} WHERE popularity IS NOT NULL"
)


def mse(pairs):
    return fmean((actual - predicted) ** 2 for actual, predicted in pairs)


def r2(pairs):
    return 1 - mse(pairs) / pvariance([actual for actual, _ in pairs])


@pytest.fixture(scope="module")
def songs(spark, sample_dir):
    return examples.build_song_examples(current_catalog(spark, sample_dir))


def test_saved_features_load_as_spark_ml_vectors(spark, data, output_dir):
    data.add(
        song=[
            rows.song(key, album_id=key, duration_ms=ms)
            for key, ms in (("b", 10), ("a", None), ("c", 40))
        ],
        album=[rows.album(key, name=key, release_date=None) for key in "bac"],
        artist=[rows.artist("r1")],
    )
    queries.feature_matrix(spark, data.path, output_dir)
    vectors = features.read_feature_vectors(
        spark, Store(spark, output_dir).current_path("vectors")
    )
    assert {
        row.song_id: row.features.toArray().tolist() for row in vectors.collect()
    } == {
        "a": [0, 0, 2025, 1970, 1, 0, 0, 0],
        "b": [0.25, 0, 2025, 1970, 1, 0.25, 1, 0],
        "c": [1, 0, 2025, 1970, 1, 1, 0, 1],
    }


def test_split_is_balanced_and_independent_of_partitioning(spark, sample_dir):
    split = queries.train_test_split(spark, sample_dir)
    result = split.collect()
    assert len(result) == len(query_rows(sample_dir, sql.TRAINING_FRAME))
    train, test = (
        [row.popularity for row in result if row.split == subset]
        for subset in ("train", "test")
    )
    assert 0.17 <= len(test) / len(result) <= 0.23
    assert abs(fmean(train) - fmean(test)) < 0.2 * pstdev(train + test)
    assert_same_rows(
        examples.train_test_split(split.drop("split").repartition(5)), result
    )


def test_training_job_scores_and_reports_held_out_rows(spark, sample_dir, output_dir):
    scored = queries.train_popularity_model(spark, sample_dir, output_dir).collect()
    assert_same_rows(
        [row[:10] for row in scored],
        collect_rows(queries.train_test_split(spark, sample_dir)),
    )
    assert all((row.predicted is None) == (row.split == "train") for row in scored)
    test_rows = [row for row in scored if row.split == "test"]
    assert all(row.residual == row.popularity - row.predicted for row in test_rows)
    pairs = [(row.popularity, row.predicted) for row in test_rows]
    assert r2(pairs) > 0.7

    store = Store(spark, output_dir)

    def read_report(name):
        return store.current(name).collect()

    [metrics] = read_report("metrics")
    assert metrics.test_rows == len(test_rows)
    assert (metrics.mse, metrics.r2) == pytest.approx((mse(pairs), r2(pairs)))
    assert_same_rows(read_report("test_predictions"), test_rows)
    assert (len(read_report("null_profile")), len(read_report("top_features"))) == (
        9,
        10,
    )
    forest = PopularityModel.load(store).forest
    assert (forest.getNumTrees, forest.getFeatureSubsetStrategy()) == (100, "all")
    assert not forest.isSet("weightCol")

    # Reports reuse the saved training run, so they do not read the input directory.
    assert queries.popularity_model_metrics(spark, "nowhere", output_dir).collect() == [
        metrics
    ]
    assert queries.top_feature_importances(spark, "nowhere", output_dir).count() == 10
    assert not queries.residual_profile(spark, "nowhere", output_dir).isEmpty()


def test_residual_profile_reconciles_with_metrics(spark, odd_dir, output_dir):
    [metrics] = queries.popularity_model_metrics(spark, odd_dir, output_dir).collect()
    profile = queries.residual_profile(spark, odd_dir, output_dir).collect()
    test_groups = [row for row in profile if row.test_rows]
    assert metrics.frame_rows == sum(row.frame_rows for row in profile)
    assert metrics.frame_rows == len(query_rows(odd_dir, sql.TRAINING_FRAME))
    assert metrics.mse * metrics.test_rows == pytest.approx(
        sum(r.mse * r.test_rows for r in test_groups)
    )
    assert metrics.r2 == pytest.approx(1 - metrics.mse / metrics.test_variance)
    assert all(
        r.mean_residual == pytest.approx(r.actual - r.mean_predicted)
        for r in test_groups
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, sample_dir):
    ranks, names, importances = zip(
        *collect_rows(queries.top_feature_importances(spark, sample_dir)), strict=True
    )
    assert ranks == tuple(range(1, 11)) and list(importances) == sorted(
        importances, reverse=True
    )
    assert sum(importances) == pytest.approx(1) and "release_year" in names[:4]


def test_reloaded_model_gives_same_predictions_without_labels(spark, songs, output_dir):
    model = PopularityModel.fit(songs, TINY_FOREST)
    store = Store(spark, output_dir)
    store.add_version({"model": model})
    reloaded_predictions = PopularityModel.load(store).predict(songs.drop("popularity"))
    assert_same_rows(
        reloaded_predictions, collect_rows(model.predict(songs).drop("popularity"))
    )


def test_training_on_large_dataset_is_independent_of_parallelism(songs, monkeypatch):
    copy_index = explode(sequence(lit(0), lit(52_000 // songs.count())))
    large_df = materialize(
        songs.withColumn("n", copy_index).withColumn("song_id", concat("song_id", "n"))
    )
    predictions = []
    for cores in (2, 16):
        monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", cores)
        predictions.append(
            collect_rows(PopularityModel.fit(large_df, TINY_FOREST).predict(songs))
        )
    assert_same_rows(*predictions)


def test_large_dataset_trains_same_forest_with_lower_memory_limit(songs, monkeypatch):
    size = ForestSize(trees=20, max_depth=6)
    baseline_model = PopularityModel.fit(songs, size)
    monkeypatch.setattr(
        "tracklake.plans.modelling.forest._MAX_ROWS_FOR_WIDE_PASSES", 100
    )
    low_memory_model = PopularityModel.fit(songs, size)
    assert (
        low_memory_model.forest.getMaxMemoryInMB()
        < baseline_model.forest.getMaxMemoryInMB()
    )
    assert (
        low_memory_model.forest.featureImportances
        == baseline_model.forest.featureImportances
    )
    assert set(low_memory_model.predict(songs).collect()) == set(
        baseline_model.predict(songs).collect()
    )


def test_encoding_aggregates_folds_per_name_before_join(songs):
    _, encoded = FeatureEncoding.fit_encode(songs)
    post_join_plan, pre_join_plan = get_executed_plan(encoded).split("Join", 1)
    assert "lambdafunction" in pre_join_plan and "lambdafunction" not in post_join_plan


def test_out_of_fold_encoding_excludes_own_label(spark, data):
    data.add(song=[rows.song("low", popularity=10), rows.song("high", popularity=90)])
    train_df = examples.build_song_examples(current_catalog(spark, data.path))
    encoding, _ = FeatureEncoding.fit_encode(train_df)
    encoded = collect_rows(
        encoding.encode(train_df, out_of_fold=True), "song_id", "features"
    )
    # Each song is encoded from the artist's only other song, smoothed halfway to the global mean (50).
    assert {key: list(vector[-2:]) for key, vector in encoded} == {
        "low": [70, 1],
        "high": [30, 1],
    }


def test_cross_validation_beats_mean_baseline_on_unseen_songs(
    spark, sample_dir, output_dir
):
    result = queries.cross_validate_by_song(spark, sample_dir, output_dir).collect()
    assert_same_rows(
        [row[:2] for row in result], query_rows(sample_dir, LABELLED_SONGS)
    )
    by_fold = {
        f: [(r.actual, r.predicted) for r in result if r.fold == f] for f in (1, 2, 3)
    }
    assert all(
        0.27 <= len(pairs) / len(result) <= 0.4 and r2(pairs) > 0.4
        for pairs in by_fold.values()
    )
    fold_metrics = Store(spark, output_dir).current("fold_metrics")
    assert_same_rows(
        fold_metrics, [(f, len(p), mse(p), r2(p)) for f, p in by_fold.items()]
    )


def test_cross_validation_does_not_leak_held_out_labels(songs):
    def predict_first_fold(labelled):
        return collect_rows(
            cross_validate(labelled, size=TINY_FOREST).where("fold = 1"),
            "song_id",
            "predicted",
        )

    baseline = predict_first_fold(songs)
    in_fold = col("song_id").isin([song_id for song_id, _ in baseline])
    relabelled = songs.withColumn(
        "popularity", when(in_fold, 0).otherwise(col("popularity"))
    )
    assert_same_rows(predict_first_fold(relabelled), baseline)


def test_tuning_saves_model_with_lowest_validation_mse(spark, sample_dir, output_dir):
    result = queries.tune_popularity_model(spark, sample_dir, output_dir).collect()
    labels = [label for _, label in query_rows(sample_dir, LABELLED_SONGS)]
    best = min(result, key=lambda row: (row.validation_mse, row.max_depth))
    assert sorted(row.max_depth for row in result) == [2, 5, 8]
    assert [row for row in result if row.chosen] == [best]
    assert (
        best.song_count == len(labels)
        and 0.15 <= best.validation_count / len(labels) <= 0.25
    )
    assert best.validation_mse < 0.6 * pvariance(labels)
    assert (
        PopularityModel.load(Store(spark, output_dir)).forest.getMaxDepth()
        == best.max_depth
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_hit_candidates_ranks_unseen_songs_by_prediction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.hit_candidates(spark, data_dir).collect()
    unseen_songs_sql = f"""
        SELECT song_id, song_name, popularity FROM {SNAPSHOT_SONGS} ANTI JOIN song USING (song_id)
        WHERE song_id IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY song_id ORDER BY snapshot_at DESC, snapshot_id DESC) = 1
    """
    assert_same_rows(
        [row[:3] for row in result], query_rows(data_dir, unseen_songs_sql)
    )
    sorted_rows = sorted(result, key=lambda row: (-row.predicted, row.song_id))
    assert [row.hit_rank for row in sorted_rows] == list(range(1, len(result) + 1))
    if folder == "sample_dir":
        pairs = [
            (row.actual, row.predicted) for row in result if row.actual is not None
        ]
        assert correlation(*zip(*pairs, strict=True)) > 0.6


def test_full_catalog_is_scored_with_one_saved_model(spark, odd_dir, output_dir):
    scores = queries.predict_popularity(spark, odd_dir, output_dir).collect()
    current_songs = query_rows(
        odd_dir, f"SELECT song_id, popularity FROM {CURRENT_SONGS}"
    )
    assert_same_rows([row[:2] for row in scores], current_songs)
    assert all(0 <= row.predicted <= 100 for row in scores)
    assert_same_rows(queries.predict_popularity(spark, odd_dir, output_dir), scores)
    assert len(Store(spark, output_dir).batches()) == 1


def test_streaming_predictions_are_accurate(spark, sample_dir):
    predictions = stream_score_songs(spark, sample_dir).where("actual IS NOT NULL")
    assert r2(collect_rows(predictions, "actual", "predicted")) > 0.6


def test_restarted_stream_reuses_model(spark, data, output_dir):
    def make_unknown_song_snapshot(run, popularity):
        item = rows.item(
            "unknown", (), None, popularity=popularity, duration_ms=None, album=None
        )
        return rows.snapshot(run, [item])

    data.add(**EdgeCaseDataGenerator(seed=3).tables())
    stream_score_songs(
        spark, data.add(raw_snapshots=[make_unknown_song_snapshot(100, 1)]), output_dir
    )
    data.add(song=[rows.song(f"hit {number}", popularity=100) for number in range(200)])
    data.add(raw_snapshots=[make_unknown_song_snapshot(101, 99)])
    result = stream_score_songs(spark, data.path, output_dir).collect()

    query = f"SELECT snapshot_id, song_id, popularity FROM {SNAPSHOT_SONGS} WHERE song_id NOTNULL"
    assert_same_rows([row[:3] for row in result], query_rows(data.path, query))
    assert all(0 <= row.predicted <= 100 for row in result)
    assert len({row.predicted for row in result if row.song_id == "unknown"}) == 1


def test_forecast_is_no_worse_than_naive_baseline(spark, sample_dir):
    result = queries.forecast_next_week(spark, sample_dir).collect()
    expected_sql = """
        WITH weeks AS (
            SELECT song_id, week, avg(popularity) AS mean
            FROM (SELECT DISTINCT song_id, date_trunc('week', snapshot_at)::DATE AS week,
                         snapshot_id, popularity
                  FROM song WHERE song_id NOTNULL AND popularity NOTNULL)
            GROUP BY ALL)
        SELECT song_id, now.week, before.mean, now.mean
        FROM weeks AS now JOIN weeks AS before USING (song_id)
        WHERE now.week = before.week + 7 AND now.week = (SELECT max(week) FROM weeks)
    """
    assert_same_rows([row[:4] for row in result], query_rows(sample_dir, expected_sql))
    baseline_mse = mse((row.actual, row.previous) for row in result)
    assert mse((row.actual, row.predicted) for row in result) <= baseline_mse


def test_forecast_does_not_leak_target_week(spark, sample_dir):
    song = Tables(spark, sample_dir).song
    result = forecast.forecast_latest_week(song)
    in_latest_week = to_date("snapshot_at") >= result.first().week_start
    inverted = when(in_latest_week, 100 - col("popularity")).otherwise(
        col("popularity")
    )
    perturbed_result = forecast.forecast_latest_week(
        song.withColumn("popularity", inverted)
    )
    assert_same_rows(
        perturbed_result.drop("actual"), collect_rows(result.drop("actual"))
    )


@pytest.mark.parametrize(
    ("weeks", "expected"), [([40, 60], 40), ([40, 40, 40, 60], 40)]
)
def test_forecast_equals_previous_week_for_constant_history(
    spark, data, weeks, expected
):
    data.add(
        song=[
            rows.song("s1", 21 * week, popularity=value)
            for week, value in enumerate(weeks)
        ]
    )
    assert collect_rows(queries.forecast_next_week(spark, data.path), "predicted") == [
        (expected,)
    ]


def test_suggested_swaps_are_optimal(spark):
    rng, max_swaps = random.Random(8), 2
    song_artists = {
        f"s{n}": rng.choice([None, "hot", "hot", "r1", "r2", "r3", f"solo{n}"])
        for n in range(24)
    }
    scores = {key: float(rng.randrange(10)) for key in song_artists}
    lineups = {
        key: rng.sample(sorted(song_artists), rng.randint(1, 9)) for key in range(25)
    }

    def compute_max_gain(lineup):
        artists = {song_artists[key] for key in lineup} - {None}
        candidates = [
            key
            for key in song_artists
            if key not in lineup and song_artists[key] in artists
        ]
        return max(
            sum(scores[key] for key in adds) - sum(scores[key] for key in drops)
            for count in range(max_swaps + 1)
            for adds in combinations(candidates, count)
            for drops in combinations(lineup, count)
            if len({song_artists[key] for key in adds}) == count
        )

    swaps = curation.suggest_swaps(
        create_df(
            spark,
            "playlist_id int, song_id string",
            [(p, s) for p in lineups for s in lineups[p] * 2],
        ),
        create_df(
            spark,
            "song_id string, song_name string, artist_id string, predicted double",
            [(key, None, song_artists[key], scores[key]) for key in song_artists],
        ),
        max_swaps,
    ).collect()
    for playlist_id, lineup in lineups.items():
        playlist_swaps = [swap for swap in swaps if swap.playlist_id == playlist_id]
        assert all(
            s.drop_song_id in lineup and s.add_song_id not in lineup
            for s in playlist_swaps
        )
        assert sum(s.gain for s in playlist_swaps) == compute_max_gain(lineup)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_suggested_swaps_have_positive_gain(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    swaps = queries.optimize_playlist_lineups(spark, data_dir).collect()
    assert swaps and all(0 < swap.gain < math.inf for swap in swaps)
    assert max(Counter(swap.playlist_id for swap in swaps).values()) <= 5
    if folder == "sample_dir":
        actual = dict(query_rows(data_dir, LABELLED_SONGS))
        labelled_swaps = [
            s for s in swaps if {s.add_song_id, s.drop_song_id} <= actual.keys()
        ]
        assert (
            fmean(
                actual[s.add_song_id] > actual[s.drop_song_id] for s in labelled_swaps
            )
            > 0.9
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("train_popularity_model", []),
        ("popularity_model_metrics", [(0, 0, None, None, None)]),
        ("top_feature_importances", []),
        ("cross_validate_by_song", []),
        (
            "tune_popularity_model",
            [(depth, 0, 0, None, depth == 2) for depth in (2, 5, 8)],
        ),
        ("hit_candidates", []),
        ("optimize_playlist_lineups", []),
        ("forecast_next_week", []),
        ("stream_score_songs", []),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, name, expected):
    assert_same_rows(JOBS[name](spark, empty_dir), expected)
