"""Regression metrics as aggregate expressions, and baselines for model comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tracklake.operators.frames import union_all, drop_null_rows
from tracklake.operators.latest import current_songs


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    return avg(F.pow(actual - predicted, 2))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if ``actual`` has zero variance."""
    return 1 - try_divide(mean_squared_error(actual, predicted), var_pop(actual))


def baseline_metrics(song: DataFrame) -> DataFrame:
    """Evaluate leave-one-out album and artist means as baseline predictors of popularity."""
    songs = drop_null_rows(
        current_songs(song, "album_id", "artist_id", "popularity"), "popularity"
    )
    return union_all(
        _compute_leave_one_out_errors(songs, f"{group}_id", f"{group}_mean")
        for group in ("album", "artist")
    )


def _compute_leave_one_out_errors(
    songs: DataFrame, key: str, baseline_name: str
) -> DataFrame:
    """Compute MSE and R-squared for the leave-one-out group mean, falling back to the global mean.

    Excluding a song from a mean of n values scales its residual by n / (n - 1). The metrics can
    therefore be derived from each group's count, sum and sum of squares, without a join.
    """
    popularity = col("popularity").cast("double")
    group_stats = songs.groupBy(key).agg(
        count("*").alias("n"),
        F.sum(popularity).alias("total"),
        F.sum(popularity * popularity).alias("squares"),
    )
    n = col("n")
    total = col("total")
    sum_squares = col("squares")
    has_peers = col(key).isNotNull() & (n > 1)

    def sum_where(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    global_mean = F.sum(total) / F.sum(n)
    group_sse = sum_where(
        has_peers, (sum_squares - total * total / n) * F.pow(n / (n - 1), 2)
    )
    fallback_sse = (
        sum_where(~has_peers, sum_squares)
        - 2 * global_mean * sum_where(~has_peers, total)
        + global_mean * global_mean * sum_where(~has_peers, n)
    )
    mse = (group_sse + fallback_sse) / F.sum(n)
    variance = F.sum(sum_squares) / F.sum(n) - global_mean * global_mean
    return group_stats.agg(
        lit(baseline_name).alias("baseline"),
        zeroifnull(F.sum(n)).alias("song_count"),
        mse.alias("mse"),
        (1 - try_divide(mse, variance)).alias("r2"),
    )
