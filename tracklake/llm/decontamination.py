"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash collision probability follows Jaccard similarity, which is tiny for a short item inside a
long document. Documents are therefore partitioned by size, and each partition uses signatures long
enough for the minimum similarity that containment implies at its upper size bound (Zhu et al., "LSH
Ensemble", 2016). Each item gets one signature per partition. Signatures use one-permutation hashing
(Li, Owen and Zhang, 2012), so longer ones cost no more to compute. An item and a document that
share the minimum hash of any bin form a candidate pair, which is verified on its actual shingles.
Items shorter than a shingle are matched by an exact join on document n-grams of the same length.

Words are lowercased runs of letters and digits, so matching ignores differences in case, whitespace
and punctuation. This module uses only built-in Spark functions.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tracklake.llm.documents import (
    doc_key,
    semi_join_documents,
    text_or_empty,
    anti_join_documents,
)
from tracklake.operators.joins import broadcast_if_small, lookup_join
from tracklake.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Partition p holds documents with at most 4 ** p shingles. The last partition's bound covers the
# maximum possible array length.
_NUM_PARTITIONS = 17


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-9,
    batch_shingles: int = 1 << 18,
) -> DataFrame:
    """Return the (``doc``, ``item_id``) pairs whose ``containment`` is at least ``threshold``.

    Containment is the exact fraction of the item's distinct shingles found in the document. For a
    pair at the threshold, the false negative rate is at most about ``miss_rate``. An item shorter
    than a shingle is fully contained in any document where its words appear consecutively. Texts
    that are null or have no words match nothing. Duplicate rows count once.

    A common phrase can make every item a candidate for one document, so candidates are verified in
    batches of about ``batch_shingles`` shingles. This bounds row size without changing the result.
    """
    tokenized = _with_words(
        benchmark.select("item_id", "text").distinct(), col("item_id")
    )
    items = materialize(
        tokenized.where(size("words") >= shingle_words)
        .select("item_id", array_distinct(_shingles(shingle_words)).alias("shingles"))
        .withColumn("item", xxhash64("item_id", "shingles"))
    )
    min_size, total_size = items.agg(
        F.min(size("shingles")), F.sum(size("shingles"))
    ).first()
    extra_bits = _extra_bin_bits(
        math.ceil(threshold * (min_size or 1)), threshold, miss_rate
    )
    items = items.withColumn(
        "batch", pmod("item", math.ceil((total_size or 1) / batch_shingles))
    )

    partition = explode(sequence(lit(0), lit(_NUM_PARTITIONS - 1))).alias("partition")
    item_sets = items.select("item", "shingles", partition).where(
        F.pow(4, "partition") >= threshold * size("shingles")
    )
    document_sets = (
        _with_words(documents, doc_key())
        .select("doc", _shingles(shingle_words).alias("shingles"))
        .withColumn("partition", ceil(log(4.0, size("shingles"))).cast("int"))
    )
    index = broadcast_if_small(
        materialize(_min_hash_per_bin(item_sets, "item", extra_bits))
    )
    collisions = _min_hash_per_bin(document_sets, "doc", extra_bits).join(
        index, "minimum"
    )
    candidates = materialize(collisions.select("doc", "item").distinct())
    verified = _compute_containment(documents, items, candidates, shingle_words)
    leaks = verified.where(col("containment") >= threshold)

    short_items = tokenized.where(size("words").between(1, shingle_words - 1))
    if widths := short_items.agg(collect_set(size("words"))).first()[0]:
        leaks = leaks.unionByName(
            _find_verbatim_matches(documents, short_items, widths)
        )
    return materialize(leaks)


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of leaked items (``n_items``)
    and maximum ``containment``, which is 0 for a clean document."""
    leak_stats = leaks.groupBy("doc").agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    return (
        documents.select(doc_key())
        .join(broadcast_if_small(materialize(leak_stats)), "doc", "left")
        .fillna(0, ["n_items", "containment"])
        .withColumn("contaminated", col("n_items") > 0)
        .select("doc.doc_id", "contaminated", "n_items", "containment")
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``leaks``, preserving all columns."""
    return anti_join_documents(documents, leaks)


def _with_words(texts: DataFrame, key: Column) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    return texts.select(key, words.alias("words"))


def _shingles(width: int) -> Column:
    """Build all ``width``-word shingles as structs. Shorter texts yield one null-padded shingle."""
    num_shingles = greatest(size("words") - (width - 1), lit(1))
    words = when(size("words") > 0, col("words")).otherwise(array(lit("")))
    return arrays_zip(
        *[F.slice(words, offset + 1, num_shingles) for offset in range(width)]
    )


def _shingles_to_strings(shingles: Column, width: int) -> Column:
    """Convert shingles to strings: Spark intersects strings by hashing, but structs pairwise."""
    return transform(
        shingles,
        lambda shingle: concat_ws(" ", *[shingle[str(i)] for i in range(width)]),
    )


def _find_verbatim_matches(
    documents: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Find exact phrase matches for ``items``, whose word counts are listed in ``widths``."""
    phrases = materialize(
        items.select("item_id", array_join("words", " ").alias("phrase"))
    )
    ngrams = concat(
        *[_shingles_to_strings(_shingles(width), width) for width in widths]
    )
    return (
        _with_words(documents, doc_key())
        .select("doc", explode(array_distinct(ngrams)).alias("phrase"))
        .join(broadcast_if_small(phrases), "phrase")
        .distinct()
        .select("doc", "item_id", lit(1.0).alias("containment"))
    )


def _extra_bin_bits(num_shared: int, threshold: float, miss_rate: float) -> int:
    """Return log2 of the number of bins needed per shingle of a partition's upper size bound.

    The union of a document and an item it contains is at most ``1 / threshold`` times that bound.
    The pair is missed only if none of its ``num_shared`` common shingles is the minimum of its bin.
    """
    for bits in count(-32):
        load_factor = 1 / (threshold * 2.0**bits)
        shingle_miss_prob = 1 + math.expm1(-load_factor) / load_factor
        if shingle_miss_prob**num_shared <= miss_rate:
            return bits


def _min_hash_per_bin(shingle_sets: DataFrame, key: str, extra_bits: int) -> DataFrame:
    """Return one row per non-empty bin of each signature. Hashes are binned by leading bits."""
    hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    bin_bits = least(greatest(2 * col("partition") + extra_bits, lit(1)), lit(64))
    # The first hash's complement is always in a different bin, so it is a safe leading sentinel.
    previous = concat(array(bitwise_not(col("hash")[0])), "hash").alias("previous")
    return (
        shingle_sets.select(
            key, "partition", (64 - bin_bits).alias("shift"), hashes.alias("hash")
        )
        .select(key, "partition", "shift", inline(arrays_zip("hash", previous)))
        .where(expr("shiftright(hash, shift) != shiftright(previous, shift)"))
        .select(key, xxhash64("partition", "hash").alias("minimum"))
    )


def _compute_containment(
    documents: DataFrame, items: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute exact containment for each candidate pair, shingling a document once per batch."""
    shingles = _shingles_to_strings(col("shingles"), shingle_words).alias("shingles")
    item_batches = (
        lookup_join(candidates, items, "item")
        .groupBy("doc", "batch")
        .agg(collect_list(struct("item_id", shingles)).alias("items"))
    )
    texts = (
        semi_join_documents(documents, candidates)
        .select(doc_key(), text_or_empty())
        .distinct()
    )
    num_shared = size(array_intersect("own", "shingles"))
    return (
        _with_words(
            texts.join(item_batches, "doc"), struct("doc", "items").alias("pair")
        )
        .select(
            "pair.*",
            _shingles_to_strings(_shingles(shingle_words), shingle_words).alias("own"),
        )
        .select("doc", "own", inline("items"))
        .select("doc", "item_id", (num_shared / size("shingles")).alias("containment"))
    )
