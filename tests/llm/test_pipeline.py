"""Stage-level and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.compare import collect_rows
from tests.support.frames import create_df
from tracklake.sources.scratch import materialize

BENCHMARK_ITEM = generate_text(20, "item")
CLEAN_ROWS = [(n, generate_text(80, n), "abc"[n % 3]) for n in range(90)]
# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_ROWS = [
    (100 + n, generate_text(80, -n).upper().replace(" ", "!! "), "a") for n in range(20)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], "b"),
    (201, replace_random_words(CLEAN_ROWS[1][1], 1, 0), "c"),
]
CONTAMINATED_ROWS = [
    (
        300,
        f"{generate_text(300, 'before')} {BENCHMARK_ITEM} {generate_text(300, 'after')}",
        "a",
    )
]


def write_corpus(spark, sf_dir, rows):
    labels = (
        [(n, 1, 0) for n in range(60)]
        + [(100 + n, 0, 0) for n in range(12)]
        + [(None,) * 3]
    )
    tables = {
        "documents": documents(spark, rows),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(0, BENCHMARK_ITEM), (None, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{sf_dir}/{name}.parquet")
    return str(sf_dir)


def test_stages_drop_expected_rows_and_shards_preserve_training_order(spark, tmp_path):
    sf_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
    )
    stage_dfs = [spark.read.parquet(f"{sf_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sf_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    id_counts = [
        Counter(doc_id for doc_id, in collect_rows(df, "doc_id")) for df in stage_dfs
    ]
    for before, after, expected_dropped in zip(
        id_counts,
        id_counts[1:],
        [LOW_QUALITY_ROWS, DUPLICATE_ROWS, CONTAMINATED_ROWS],
        strict=False,
    ):
        assert before - after == Counter(row[0] for row in expected_dropped)
    assert Counter(collect_rows(stage_dfs[4], "source")) == {
        ("a",): 15,
        ("b",): 30,
        ("c",): 45,
    }
    expected_order = collect_rows(
        corpus_pipeline.mix_sources(spark, stage_dfs[3], sf_dir), "doc_id"
    )
    assert (
        collect_rows(stage_dfs[5].orderBy("shard", "slot"), "doc_id") == expected_order
    )
    assert stage_dfs[5].agg(count_distinct("shard")).first()[0] == 40


@pytest.mark.parametrize(
    "rows", [CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS, []], ids=["odd", "empty"]
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert result_df.columns == [*documents(spark, []).columns, "shard", "slot"]
    output_rows = set(collect_rows(result_df, "doc_id", "text", "source"))
    assert output_rows <= set(rows) - set(LOW_QUALITY_ROWS) and bool(
        output_rows
    ) == bool(rows)


def test_sharding_falls_back_to_id_order_without_file_metadata(spark):
    sharded_df = corpus_pipeline.cut_into_shards(
        spark, documents(spark, CLEAN_ROWS[::-1]), ""
    )
    assert collect_rows(sharded_df.orderBy("shard", "slot"), "doc_id") == [
        (n,) for n in range(90)
    ]


def test_order_is_preserved_when_file_numbers_exceed_zero_padding(spark, tmp_path):
    file_ids = [(20_000, 0), (99_999, 999), (99_999, 1_000), (100_000, 0)]
    for index, (task_number, file_number) in enumerate(file_ids):
        table = pa.table({"doc_id": [-2 * index, -2 * index - 1], "text": ["a", "b"]})
        pq.write_table(
            table, tmp_path / f"part-{task_number:05}-job-c{file_number:03}.parquet"
        )
    sharded_df = corpus_pipeline.cut_into_shards(
        spark, spark.read.parquet(str(tmp_path)), ""
    )
    assert collect_rows(sharded_df.orderBy("shard", "slot"), "doc_id") == [
        (-n,) for n in range(8)
    ]
