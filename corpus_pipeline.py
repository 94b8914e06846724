"""Pipeline that turns raw documents into training shards.

    quality filter -> near-duplicate removal -> decontamination -> curriculum mix -> sharding

Each stage takes the output of the previous stage and preserves all of its columns; the last stage
adds ``shard`` and ``slot``. Nulls, empty texts and duplicate rows are handled as documented by each
stage's operator, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, regexp_extract, struct

from tracklake.cli import main
from tracklake.llm import recipe
from tracklake.llm.decontamination import drop_contaminated, find_leaks
from tracklake.llm.documents import doc_key
from tracklake.llm.mixing import place_documents, sort_for_training
from tracklake.llm.near_duplicates import drop_near_duplicates
from tracklake.llm.quality import drop_low_quality
from tracklake.llm.sharding import shard_rows
from tracklake.sources.scratch import materialize


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_low_quality(
        docs, recipe.train_quality_model(spark, sf_dir), recipe.MIN_GRADE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs, find_leaks(docs, recipe.read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the curriculum and sort them into training order."""
    return sort_for_training(place_documents(docs, recipe.build_curriculum(docs)))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards of similar byte size. Shard and slot define the training order."""
    return shard_rows(
        docs, recipe.NUM_SHARDS, _file_row_order(docs), recipe.stored_size()
    )


STAGES = [
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _file_row_order(docs: DataFrame) -> Column:
    """Return a sort key for Parquet file and row order, falling back to the document id."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return doc_key()
    # File names contain a task number and a per-task file number. Both can exceed their zero padding.
    file_name = metadata["file_name"]
    task_number = regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("long")
    return struct(task_number, length(file_name), file_name, metadata["row_index"])


if __name__ == "__main__":
    main(jobs={"run": run})
