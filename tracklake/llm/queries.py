"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` and, where needed, ``labels``, ``benchmark`` and
``embeddings``. Each job returns one summary row per document. Call the operators directly for
texts, spans and match details.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    unhex,
)

from tracklake.llm import language_model, recipe, token_files
from tracklake.llm.decontamination import find_leaks, flag_contaminated
from tracklake.llm.documents import text_bytes
from tracklake.llm.mixing import place_documents
from tracklake.llm.near_duplicates import find_near_duplicates
from tracklake.llm.quality import grade_documents
from tracklake.llm.recipe import read_table
from tracklake.llm.repeats import remove_repeats
from tracklake.llm.sharding import shard_rows
from tracklake.llm.subwords import get_tokenizer_path
from tracklake.llm.toxicity import score_toxicity
from tracklake.llm.unigram import compute_unigram_scores
from tracklake.llm.vector_search import VectorIndex
from tracklake.sources.scratch import materialize, new_scratch_path
from tracklake.sources.tables import repartition_for_parallelism


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples per document, ordered by first position."""
    documents = read_table(spark, data_dir, "documents")
    placed = place_documents(
        documents, recipe.build_curriculum(documents), columns=["doc_id"]
    )
    report = placed.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        get("positions", 0).alias("first_position"),
    )
    return report.orderBy(asc_nulls_last("first_position"), "doc_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade, probability of not being junk, and ``kept`` flag."""
    model = recipe.train_quality_model(spark, data_dir)
    return grade_documents(_documents(spark, data_dir), model, recipe.MIN_GRADE)


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each text's log10 probability under the attention model and a unigram baseline.

    Both models train on 90% of the documents. The rest, and any with a null id, are held out.
    """
    documents = _documents(spark, data_dir)
    held_out = _in_fold(col("doc.doc_id"), 0, of=10)
    baseline = compute_unigram_scores(
        documents, documents.where(~_in_fold(col("doc_id"), 0, of=10))
    )
    corpus = language_model.tokenize(
        documents, get_tokenizer_path(recipe.TOKENIZER, tokenizer_dir)
    )
    model = language_model.train_language_model(corpus.where(~held_out))
    scores = language_model.score_texts(corpus, model).dropDuplicates(["doc"])
    return baseline.join(scores, "doc").select(
        "doc.doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        recipe.stored_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    sharded = shard_rows(
        materialize(metadata),
        recipe.NUM_SHARDS,
        col("digest"),
        col("size"),
        [col("doc_id")],
    )
    return sharded.drop("digest").withColumn("grown_shard", lit(None).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's bytes in repeated 400-byte passages and a digest of the remaining text."""
    return remove_repeats(_documents(spark, data_dir), length=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors, k=20).search(
        vectors.where(col("vec_id") % 20 == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is kept."""
    clusters = find_near_duplicates(_documents(spark, data_dir))
    return clusters.select("doc.doc_id", "n_shingles", "component_id", "kept")


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, then read them back and report each document."""
    token_dir = output_dir or new_scratch_path(spark)
    tokenizer_path = get_tokenizer_path(recipe.TOKENIZER, tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, token_dir, tokenizer_path, recipe.END_ID)
    return token_files.read_documents(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, benchmark item count and item coverage."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(documents, leaks)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    held_out = _in_fold(col("doc_id"), 1, of=3)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_toxicity(_documents(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _in_fold(doc_id: Column, fold: int, of: int) -> Column:
    """Return whether an id hashes to ``fold`` out of ``of`` folds. Null ids are in every fold."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % of == fold, lit(True))
