"""Test that ingest jobs avoid redundant scans of their documents, regardless of content.

All snapshots and files, including the malformed ones, are synthetic.
"""

from pathlib import Path

import pytest

from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.frames import get_executed_plan, create_df
from tracklake.schemas import LONG, struct
from tracklake.session import cached
from tracklake.sources import ledger
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables

ARTIST_FILE = rows.staged("artist_data/one", rows.ARTIST_HEADER, "r1,Ana,")


@pytest.fixture
def cached_plans(monkeypatch):
    """Return a helper that patches ``modules`` to record the plan of each DataFrame they cache."""
    plans = []

    def cached_spy(df):
        plans.append(get_executed_plan(df.select("*")))
        return cached(df)

    def patch_modules(*modules):
        for module in modules:
            monkeypatch.setattr(module, "cached", cached_spy)
        return plans

    return patch_modules


def test_ledger_filters_keys_only_if_some_are_already_recorded(
    spark, output_dir, cached_plans
):
    store = Store(spark, output_dir)
    plans = cached_plans(ledger)
    store.commit(store.next_batch("take"), {"taken": spark.range(1)})
    key_ledger = ledger.Ledger(store, "taken", struct(id=LONG), "id")
    keys = [(1,), (1,), (None,)]
    with key_ledger.unlisted(create_df(spark, "id long", keys)) as new_keys:
        assert_same_rows(new_keys, keys)
    assert len(plans) == 1
    with key_ledger.unlisted(create_df(spark, "id long", [(0,), *keys])) as new_keys:
        assert_same_rows(new_keys, [(1,), (1,)])
