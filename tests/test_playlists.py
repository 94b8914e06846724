"""Tests for playlist history against manually computed results."""

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tracklake.plans.playlists import history
from tracklake.sources.tables import Tables


@pytest.fixture
def states(spark, data):
    def make_items(*song_ids, popularity=50):
        return [rows.item(song_id, popularity=popularity) for song_id in song_ids]

    data.add(
        playlist_fetches=[
            rows.fetch(1, 0, make_items("a", "b", "a", popularity=None)),
            rows.fetch(1, 1, None),
            rows.fetch(1, 3, make_items("cut short")),
            rows.fetch(1, 3, make_items(None, "b", "a"), attempt=1),
            rows.fetch(1, 4, []),
            rows.fetch(1, 5, make_items("b")),
            rows.fetch(2, 0, make_items("b")),
        ]
    )
    return history.build_playlist_states(Tables(spark, data.path).playlist_fetches)


def test_detects_changes_between_consecutive_states(states):
    assert_same_rows(
        history.detect_playlist_changes(states),
        [
            (1, 3, "a", "moved", 0, 2),
            (1, 4, "a", "left", 2, None),
            (1, 4, "b", "left", 1, None),
            (1, 5, "b", "entered", None, 0),
        ],
    )


@pytest.mark.parametrize("states_per_block", [2, 1024])
def test_stay_ends_only_when_song_is_absent(states, states_per_block):
    run_time = rows.run_time
    assert_same_rows(
        history.compute_playlist_stays(states, states_per_block),
        [
            (
                1,
                "a",
                1,
                run_time(0),
                run_time(3).replace(second=1),
                None,
                50,
                2,
                0,
                False,
            ),
            (
                1,
                "b",
                1,
                run_time(0),
                run_time(3).replace(second=1),
                None,
                50,
                2,
                1,
                False,
            ),
            (1, "b", 2, run_time(5), run_time(5), 50, 50, 1, 0, True),
            (2, "b", 1, run_time(0), run_time(0), 50, 50, 1, 0, True),
        ],
    )
