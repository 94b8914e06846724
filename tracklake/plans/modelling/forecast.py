"""Forecasting each song's popularity one week ahead."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_sub,
    datediff,
    lag,
    lit,
    when,
    zeroifnull,
)

from tracklake.functions.dates import week_start
from tracklake.operators.frames import drop_null_rows
from tracklake.sources.scratch import materialize

# Keep the ridge penalty small: momentum and excess are nearly collinear, and strong regularization
# would obscure their separate effects.
_REG_PARAM = 0.01


def build_weekly_history(song: DataFrame) -> DataFrame:
    """Return each song's weekly mean popularity (``actual``) with lag features.

    ``previous`` is the prior week's mean, ``momentum`` is the change per week leading up to it, and
    ``excess`` is ``previous`` minus the song's running mean through that week. Rows with no data
    for the immediately preceding week are dropped.
    """
    weekly_means = (
        drop_null_rows(song, "song_id", "popularity")
        .withColumn("week_start", week_start(col("snapshot_at")))
        .select("song_id", "week_start", "snapshot_id", "popularity")
        .distinct()
        .groupBy("song_id", "week_start")
        .agg(avg("popularity").alias("actual"))
    )
    window = Window.partitionBy("song_id").orderBy("week_start")
    lag1_mean, lag2_mean = (lag("actual", offset).over(window) for offset in (1, 2))
    lag1_week, lag2_week = (lag("week_start", offset).over(window) for offset in (1, 2))
    running_mean = avg("actual").over(window.rowsBetween(Window.unboundedPreceding, -1))
    history = weekly_means.withColumns(
        {
            "previous": when(lag1_week == date_sub("week_start", 7), lag1_mean),
            "momentum": zeroifnull(
                (lag1_mean - lag2_mean) * 7 / datediff(lag1_week, lag2_week)
            ),
            "excess": lag1_mean - running_mean,
        }
    )
    return drop_null_rows(history, "previous")


def forecast_latest_week(song: DataFrame) -> DataFrame:
    """Forecast the latest week's popularity by linear regression on the week-over-week change.

    The regression is fitted across all songs, on earlier weeks only.
    """
    labelled = drop_null_rows(song, "song_id", "popularity")
    latest_week = lit(labelled.agg(week_start(F.max("snapshot_at"))).first()[0])
    history = materialize(build_weekly_history(song)).withColumns(
        {
            "features": array_to_vector(array("previous", "momentum", "excess")),
            "change": col("actual") - col("previous"),
        }
    )
    train_df = history.where(col("week_start") < latest_week)
    test_df = history.where(col("week_start") == latest_week)
    predicted = col("previous")
    if not train_df.isEmpty():
        regression = LinearRegression(
            labelCol="change", regParam=_REG_PARAM, solver="normal"
        )
        test_df = regression.fit(train_df).transform(test_df)
        predicted += col("prediction")
    return test_df.select(
        "song_id", "week_start", "previous", "actual", predicted.alias("predicted")
    )
