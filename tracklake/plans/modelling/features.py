"""Numeric and one-hot features for examples whose nulls have been filled."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    lit,
    month,
    when,
    year,
)

from tracklake.functions.tracks import duration_minutes
from tracklake.operators.joins import count_occurrences, lookup_join
from tracklake.operators.ranking import number_rows
from tracklake.plans.modelling.examples import LABEL
from tracklake.schemas import INT, TEXT, struct

NUMERIC_FEATURES = [
    "duration_ms",
    "total_tracks",
    "song_added_year",
    "release_year",
    "release_month",
    "duration_minutes",
]
SCALED_FEATURES = ["duration_ms", "total_tracks", "duration_minutes"]
CATEGORICAL_COLUMNS = ["album_name", "artist_name"]


def feature_ranges() -> list[Column]:
    """Return a ``[min, max]`` aggregate for each scaled feature, aliased to the feature name."""
    raw = _raw_features()
    return [
        array(F.min(raw[name]), F.max(raw[name])).cast("array<double>").alias(name)
        for name in SCALED_FEATURES
    ]


def numeric_features(ranges: Row) -> dict[str, Column]:
    """Return the ``NUMERIC_FEATURES`` expressions, with ``SCALED_FEATURES`` min-max scaled.

    ``ranges`` is a row of :func:`feature_ranges`. Constant features scale to 0, and out-of-range
    values are clipped to [0, 1].
    """
    features = _raw_features()
    for name in SCALED_FEATURES:
        low, high = ranges[name]
        scaled = lit(0.0) if low == high else (features[name] - low) / (high - low)
        features[name] = greatest(lit(0.0), least(lit(1.0), scaled))
    return features


def build_song_features(examples: DataFrame) -> DataFrame:
    """Return each example's song id, categorical columns, label, date parts and scaled features."""
    features = numeric_features(examples.agg(*feature_ranges()).first())
    return examples.select(
        "song_id",
        *CATEGORICAL_COLUMNS,
        LABEL,
        *[
            features[name].alias(name)
            for name in NUMERIC_FEATURES
            if name not in SCALED_FEATURES
        ],
        *[features[name].alias(f"{name}_scaled") for name in SCALED_FEATURES],
    )


def build_one_hot_vocabulary(examples: DataFrame) -> DataFrame:
    """Build the one-hot vocabulary: each category with its feature name, index and row count.

    Indices start after the numeric features and are ordered by column and category. Each column's
    first category is the reference level and gets no index. The vocabulary is a DataFrame because
    it grows with the catalog; a fitted ``StringIndexer`` would have to fit in one process's memory.
    """
    keys = ["column_name", "category"]
    counts = count_occurrences(
        examples.unpivot([], CATEGORICAL_COLUMNS, *keys), keys, "row_count"
    )
    numbered = number_rows(counts, keys, "place")
    first_positions = numbered.groupBy("column_name").agg(
        F.min("place").alias("first_place")
    )
    dropped_count = array_position(lit(sorted(CATEGORICAL_COLUMNS)), col("column_name"))
    index = len(NUMERIC_FEATURES) + col("place") - 1 - dropped_count
    has_indicator = col("place") > col("first_place")
    return numbered.join(broadcast(first_positions), "column_name").select(
        *keys,
        when(has_indicator, concat_ws("_", *keys)).alias("feature_name"),
        when(has_indicator, index).alias("feature_index"),
        "row_count",
    )


def build_feature_vectors(examples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each example's ``song_id``, ``label`` and sparse ``features`` vector.

    Vectors are built in Spark ML's underlying struct format to avoid a Python UDF. Once they are
    written, :func:`read_feature_vectors` reads them back as a vector column.
    """
    numeric = numeric_features(examples.agg(*feature_ranges()).first())
    entries = [
        _sparse_entry(lit(index), value) for index, value in enumerate(numeric.values())
    ]
    for column in CATEGORICAL_COLUMNS:
        indices = vocabulary.where(col("column_name") == column).select(
            col("category").alias(column), col("feature_index").alias(f"{column}_index")
        )
        examples = lookup_join(examples, indices, column)
        entries.append(_sparse_entry(col(f"{column}_index"), lit(1)))
    vector_size = (
        len(NUMERIC_FEATURES) + vocabulary.agg(count("feature_index")).scalar()
    )
    nonzero = F.filter(
        array(*entries), lambda e: e["index"].isNotNull() & (e["value"] != 0)
    )
    vector = F.struct(
        lit(0).cast("byte").alias("type"),
        vector_size.cast(INT).alias("size"),
        col("entries.index").alias("indices"),
        col("entries.value").alias("values"),
    )
    return examples.withColumn("entries", nonzero).select(
        "song_id", col(LABEL).alias("label"), vector.alias("features")
    )


def read_feature_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read saved :func:`build_feature_vectors` output with ``features`` as a Spark ML vector."""
    return spark.read.schema(
        struct(song_id=TEXT, label=INT, features=VectorUDT())
    ).parquet(path)


def explode_feature_vectors(vectors: DataFrame) -> DataFrame:
    """Explode :func:`build_feature_vectors` output to one row per example and non-zero feature."""
    entries = arrays_zip(
        col("features.indices").cast("array<bigint>").alias("feature_index"),
        col("features.values").alias("feature_value"),
    )
    return vectors.select("song_id", "label", inline(entries))


def _raw_features() -> dict[str, Column]:
    derived = {
        "song_added_year": year("song_added"),
        "release_year": year("release_date"),
        "release_month": month("release_date"),
        "duration_minutes": duration_minutes(col("duration_ms")),
    }
    return {name: derived.get(name, col(name)) for name in NUMERIC_FEATURES}


def _sparse_entry(index: Column, value: Column) -> Column:
    return F.struct(index.cast(INT).alias("index"), value.cast("double").alias("value"))
