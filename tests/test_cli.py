"""Tests that the CLI forwards paths and parameters to jobs."""

from datetime import date

import pytest

from tests.support import rows
from tests.support.compare import collect_rows
from tracklake import cli
from tracklake.registry import JOBS
from tracklake.sources.tables import Tables


def run(spark, *argv):
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    ("options", "category"), [([], "Old"), (["--as-of", "2025-01-26"], "New")]
)
def test_as_of_date_defaults_to_today_unless_specified(
    spark, data, output_dir, options, category
):
    data.add(song=[rows.song("s1", song_added=date(2025, 1, 20))])
    run(
        spark, "new_vs_old_songs_performance", data.path, "--save", output_dir, *options
    )
    assert collect_rows(spark.read.parquet(output_dir), "song_category") == [
        (category,)
    ]
