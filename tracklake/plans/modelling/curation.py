"""Playlist curation based on predicted popularity."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    asc,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from tracklake.operators.frames import drop_null_rows
from tracklake.operators.joins import lookup_join
from tracklake.operators.latest import get_latest_records
from tracklake.operators.normalize import extract_unique_items
from tracklake.operators.ranking import number_rows, top_k_per_group
from tracklake.plans.modelling.examples import (
    EXAMPLE_COLUMNS,
    LABEL,
    build_item_examples,
    build_song_examples,
)
from tracklake.plans.modelling.forest import (
    LIGHT_FOREST,
    MODEL_DATASET,
    PopularityModel,
)
from tracklake.plans.playlists.contents import (
    FETCH_ORDER,
    get_latest_successful_fetches,
)
from tracklake.sources.scratch import materialize
from tracklake.sources.store import Store

_SONG_VALUES = [name for name in EXAMPLE_COLUMNS if name != "song_id"]


def fit_catalog_model(catalog: DataFrame) -> PopularityModel:
    """Fit a popularity model on the current catalog.

    With one example per song, album and artist names are target-encoded from other songs only,
    which matches how a new song is encoded at inference time.
    """
    return PopularityModel.fit(materialize(build_song_examples(catalog)), LIGHT_FOREST)


def load_or_fit_model(
    store: Store, get_catalog: Callable[[], DataFrame]
) -> PopularityModel:
    """Load the latest model, first fitting and saving one from ``get_catalog()`` if none exists."""
    if not store.batches_of(MODEL_DATASET, last=1):
        store.add_version({MODEL_DATASET: fit_catalog_model(get_catalog())})
    return PopularityModel.load(store)


def score_catalog(catalog: DataFrame, model: PopularityModel) -> DataFrame:
    """Return each current song's ``actual`` and ``predicted`` popularity, and the ``residual``.

    Out-of-fold encoding keeps a song's own label out of its features. The model may still have been
    trained on these songs, so the residuals do not measure its accuracy.
    """
    residual = (col(LABEL) - col("predicted")).alias("residual")
    actual = col(LABEL).alias("actual")
    return model.predict(catalog, out_of_fold=True).select(
        "song_id", actual, "predicted", residual
    )


def score_snapshots(snapshots: DataFrame, model: PopularityModel) -> DataFrame:
    """Return the ``actual`` and ``predicted`` popularity of every song in each decoded snapshot."""
    predictions = model.predict(
        build_item_examples(extract_unique_items(snapshots), "snapshot_id")
    )
    return predictions.select(
        "snapshot_id", "song_id", col(LABEL).alias("actual"), "predicted"
    )


def hit_candidates(
    snapshots: DataFrame, song: DataFrame, model: PopularityModel
) -> DataFrame:
    """Rank songs in decoded snapshots but not the warehouse by descending predicted popularity."""
    order_by = ["snapshot_at", "snapshot_id"]
    examples = build_item_examples(extract_unique_items(snapshots), *order_by)
    new_songs = get_latest_records(examples, ["song_id"], _SONG_VALUES, order_by).join(
        song.select("song_id").distinct(), "song_id", "left_anti"
    )
    scored = model.predict(new_songs).select(
        "song_id", "song_name", col(LABEL).alias("actual"), "predicted"
    )
    return number_rows(scored, [desc("predicted"), "song_id"], "hit_rank")


def optimize_lineups(
    playlist_fetches: DataFrame,
    catalog: DataFrame,
    model: PopularityModel,
    max_swaps: int = 5,
) -> DataFrame:
    """Run :func:`suggest_swaps` on the current playlists, using all playlist and catalog songs.

    Each song is scored once, from its catalog row if present, otherwise its latest playlist item.
    """
    order_by = [*FETCH_ORDER, "item_pos"]
    items = (
        get_latest_successful_fetches(
            playlist_fetches, ["playlist_id"], items=col("payload.items")
        )
        .select("*", posexplode("items").alias("item_pos", "item"))
        .select("playlist_id", *order_by, "item.*")
    )
    lineups = materialize(build_item_examples(items, "playlist_id", *order_by))
    latest_items = get_latest_records(
        lineups, ["song_id"], [*_SONG_VALUES, "artist_id"], order_by
    )
    songs = latest_items.join(catalog, "song_id", "left_anti").union(
        catalog.select(*latest_items.columns)
    )
    predictions = model.predict(songs, out_of_fold=True)
    scores = predictions.select("song_id", "song_name", "artist_id", "predicted")
    return suggest_swaps(lineups, materialize(scores), max_swaps)


def suggest_swaps(
    lineups: DataFrame, scores: DataFrame, max_swaps: int = 5
) -> DataFrame:
    """Suggest up to ``max_swaps`` swaps per playlist that most increase its predicted popularity.

    ``lineups`` has ``playlist_id`` and ``song_id``; ``scores`` has one row per ``song_id``, with
    ``song_name``, ``artist_id`` and ``predicted``. Swaps preserve a playlist's length and style:
    candidates are limited to one song per artist already on it. The highest-scoring candidate
    replaces the lowest-scoring song, and so on in rank order while the gain is positive.
    """
    playlist_songs = lookup_join(
        lineups.select("playlist_id", "song_id").distinct(), scores, "song_id"
    )

    def rank_for_swap(songs: DataFrame, prefix: str, descending: bool) -> DataFrame:
        order_by = [desc("predicted") if descending else asc("predicted"), "song_id"]
        columns = [
            col(c).alias(f"{prefix}_{c}") for c in ("song_id", "song_name", "predicted")
        ]
        ranked = top_k_per_group(songs, ["playlist_id"], order_by, max_swaps, "swap_no")
        return ranked.select("playlist_id", "swap_no", *columns)

    removals = rank_for_swap(playlist_songs, "drop", descending=False)
    additions = rank_for_swap(
        _find_swap_candidates(playlist_songs, scores), "add", descending=True
    )
    return (
        removals.join(additions, ["playlist_id", "swap_no"])
        .withColumn("gain", col("add_predicted") - col("drop_predicted"))
        .where(col("gain") > 0)
    )


def _find_swap_candidates(playlist_songs: DataFrame, scores: DataFrame) -> DataFrame:
    """For each artist on a playlist, return their highest-scoring song not already on it.

    If the playlist has n of the artist's songs, the candidate is the first unused rank in the
    artist's top n + 1. Joining on rank avoids a fan-out over every song by the artist.
    """
    group_keys = ["playlist_id", "artist_id"]
    playlist_songs = drop_null_rows(playlist_songs, "artist_id")
    max_artist_songs = (
        playlist_songs.groupBy(*group_keys)
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()[0]
    )
    ranked = top_k_per_group(
        scores,
        ["artist_id"],
        [desc("predicted"), "song_id"],
        max_artist_songs + 1,
        "rank",
    )
    unused_ranks = array_except(sequence(lit(1), size("taken") + 1), "taken")
    candidate_ranks = (
        lookup_join(
            playlist_songs, ranked.select("song_id", "rank"), "song_id", how="left"
        )
        .groupBy(*group_keys)
        .agg(collect_list("rank").alias("taken"))
        .select(*group_keys, array_min(unused_ranks).alias("rank"))
    )
    return lookup_join(candidate_ranks, ranked, "artist_id", "rank")
