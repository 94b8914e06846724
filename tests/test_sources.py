"""Tests for stores, keyed tables, scratch storage and input table discovery."""

import json
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from tests.support import rows
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import stopped_before_move
from tests.support.folders import write_file
from tests.support.frames import create_df
from tracklake.schemas import INT, LONG, TEXT, struct
from tracklake.sources.catalog import create_or_replace_table
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.ledger import Ledger
from tracklake.sources.scratch import materialize, get_checkpoint_folder
from tracklake.sources.store import Store
from tracklake.sources.tables import Tables

ID_SCHEMA = struct(id=LONG)


def get_row_counts(store):
    return [store.read(dataset, ID_SCHEMA).count() for dataset in ("left", "right")]


def test_failed_write_exposes_no_partial_batch(spark, output_dir):
    failing_df = spark.range(3).where(raise_error("no luck").isNull())
    with pytest.raises(Exception, match="no luck"):
        Store(spark, output_dir).commit(
            "load-0", {"left": spark.range(2), "right": failing_df}
        )
    store = Store(spark, output_dir)
    assert (get_row_counts(store), store.batches()) == ([0, 0], [])


@pytest.mark.parametrize(
    ("stop", "expected"),
    [("/_commits/", [0, 0]), ("/left/", [2, 3]), ("/right/", [2, 3])],
)
def test_interrupted_commit_is_atomic(spark, output_dir, stop, expected):
    with stopped_before_move(stop):
        Store(spark, output_dir).commit(
            "load-0", {"left": spark.range(2), "right": spark.range(3)}
        )
    assert get_row_counts(Store(spark, output_dir)) == expected


def test_reader_can_open_store_during_commit(spark, output_dir, monkeypatch):
    writer = Store(spark, output_dir)
    original_move = writer.files.move

    def open_store_then_move(source, target):
        Store(spark, output_dir)
        original_move(source, target)

    monkeypatch.setattr(writer.files, "move", open_store_then_move)
    writer.commit("load-0", {"left": spark.range(2), "right": spark.range(3)})
    assert get_row_counts(writer) == [2, 3]


def test_batch_cannot_be_committed_twice(spark, output_dir):
    store = Store(spark, output_dir)
    store.commit("load-0", {"left": spark.range(2)})
    with pytest.raises(FileExistsError):
        store.commit("load-0", {"left": spark.range(5)})
    assert spark.read.parquet(f"{output_dir}/left").count() == 2


@pytest.mark.parametrize(
    ("stop", "size"), [("/_commits/", 2), ("/_replaced/", 3), ("/report", 3)]
)
def test_interrupted_replace_recovers_to_single_version(spark, output_dir, stop, size):
    Store(spark, output_dir).replace("report", spark.range(2))
    with stopped_before_move(stop):
        Store(spark, output_dir).replace("report", spark.range(3))
    store = Store(spark, output_dir)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/report"), [(n,) for n in range(size)]
    )
    assert store.replace("report", spark.range(4)).count() == 4
    assert (
        spark.read.parquet(f"{output_dir}/_replaced/version-000000001/*").count() == 2
    )


def test_upserts_are_visible_in_view_and_files(spark, output_dir, monkeypatch):
    monkeypatch.setattr("tracklake.sources.keyed_table._MAX_CHANGES", 3)
    table = KeyedTable(
        Store(spark, output_dir), "t", struct(key=TEXT, value=INT), ["key"]
    )
    expected, reader_session = {}, spark.newSession()
    assert not table.exists() and table.read().isEmpty()
    batches = (
        {"a": 1, None: 2},
        {"b": 3},
        {"b": None, None: 4},
        {"c": 5},
        {},
        {"a": 6},
    )
    for batch_id, changes in enumerate(batches):
        changes_df = create_df(spark, "key string, value int", changes.items())
        table.upsert_lazily(changes_df, f"step-{batch_id}")
        if not expected:
            view = table.create_view()
        expected |= changes
        assert_same_rows(reader_session.table(view), expected.items())
    assert len(table.store.batches("fold")) == 1
    assert_same_rows(table.read(), expected.items())
    table.upsert(create_df(spark, "key string, value int", [("c", 7)]))
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/t"), (expected | {"c": 7}).items()
    )


def test_ledger_compacts_batches_without_losing_entries(spark, output_dir, monkeypatch):
    monkeypatch.setattr("tracklake.sources.ledger._BATCHES_PER_MERGE", 2)
    store = Store(spark, output_dir)
    ledger = Ledger(store, "taken", ID_SCHEMA, "id")
    for i in range(5):
        store.commit(store.next_batch("take"), {"taken": spark.range(i, i + 1, 1, 1)})
        if i == 3:
            with stopped_before_move("/_replaced/", skip=2):
                ledger.entries_for(spark.range(1))
            Store(spark, output_dir)
        assert ledger.entries_for(spark.range(0, 9, 1, 1)).count() == i + 1
    assert len(store.batches_of("taken")) == 2
    with ledger.unlisted(spark.range(3, 7)) as unprocessed_df:
        assert_same_rows(unprocessed_df, [(5,), (6,)])


def test_materialize_writes_to_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_managed_table_is_never_replaced(spark, output_dir):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="lose its data"):
        create_or_replace_table(spark, "precious", ID_SCHEMA, output_dir)
    assert spark.table("precious").count() == 2


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="song"):
        Tables(spark, str(tmp_path)).song.count()


def test_reads_table_partitioned_by_schema_column(spark, data, tmp_path):
    song_df = Tables(
        spark, data.add(song=[rows.song("s1", run) for run in range(3)])
    ).song
    song_df.write.partitionBy("snapshot_id").parquet(str(tmp_path / "song"))
    assert_same_rows(Tables(spark, str(tmp_path)).song, collect_rows(song_df))


@pytest.mark.parametrize("stamp", ["2025-01-03T08:00:05.25", "2025-01-03 08_00_05"])
def test_parses_file_name_timestamp_with_separators(spark, tmp_path, stamp):
    write_file(tmp_path, f"raw_data/to_process/raw_{stamp}.json", "{}")
    snapshots_df = Tables(spark, str(tmp_path)).raw_snapshots
    assert collect_rows(snapshots_df, "snapshot_at", "body") == [
        (datetime(2025, 1, 3, 8, 0, 5), "{}")
    ]


def test_missing_tables_fall_back_to_individual_files(spark, tmp_path):
    root = tmp_path / "my bucket"
    document = json.dumps(
        {"Hits é": {"items": [rows.item("s1")]}}, indent=1, ensure_ascii=False
    )
    labeled_key = "raw_data/to_process/raw_20250103T080005_17.json"
    unlabeled_key = "raw_data/to_process/x y.json"
    staged_key = (
        "transformed_data/artist_data/artist_transformed_20250103T080005_17.csv"
    )
    write_file(root, labeled_key, document)
    write_file(root, unlabeled_key, "{}")
    write_file(root, staged_key, rows.ARTIST_HEADER)
    write_file(
        root,
        "transformed_data/processed_snapshots/batch=snapshots-0/part.parquet",
        "log",
    )

    tables = Tables(spark, str(root))
    snapshots = {row.file_key: row for row in tables.raw_snapshots.collect()}
    assert snapshots.keys() == {labeled_key, unlabeled_key}
    assert snapshots[labeled_key][::2] == (17, datetime(2025, 1, 3, 8, 0, 5), document)
    assert None not in snapshots[unlabeled_key].asDict().values()
    files = collect_rows(tables.staged_files, "file_key", "snapshot_id", "body")
    assert files == [(staged_key, 17, rows.ARTIST_HEADER)]
