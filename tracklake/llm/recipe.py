"""Production settings shared by the jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, lit, octet_length, when

from tracklake.llm.documents import text_or_empty
from tracklake.llm.ordinal import OrdinalModel
from tracklake.llm.quality import fit_quality_model
from tracklake.operators.ranking import number_rows
from tracklake.sources.tables import Tables

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
TOXICITY_THRESHOLD = 0.7

# Document quality grades, from worst to best.
JUNK, ABUSIVE_PROSE, CLEAN_PROSE = range(3)
# The quality filter only removes junk; abusive content is handled by toxicity scoring.
MIN_GRADE = ABUSIVE_PROSE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    location = Tables(spark, data_dir).location(name)
    if location is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return spark.read.parquet(location)


def train_quality_model(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the classifier on ``documents``, combining the two ``labels`` flags into one grade."""
    prose_grade = when(col("toxic") == 1, ABUSIVE_PROSE).otherwise(CLEAN_PROSE)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, prose_grade)
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def build_curriculum(documents: DataFrame) -> DataFrame:
    """Build a schedule that starts uniform and shifts linearly towards higher-weighted sources.

    Mean weights over training cycle through 1, 2, 3, with sources sorted by name and nulls last.
    """
    sources = documents.select("source").distinct()
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank")
    mean = (col("rank") - 1) % 3 + 1
    initial = lit(2.0)
    return ranked.select("source", array(initial, 2 * mean - initial).alias("weights"))


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes, including the record header."""
    return octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES
