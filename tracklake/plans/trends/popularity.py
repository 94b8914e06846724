"""Song popularity trends over time.

Each song is first deduplicated to one row per day or week, which bounds window partition sizes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, lag, unix_date, when

from tracklake.functions.dates import week_start
from tracklake.operators.frames import drop_null_rows
from tracklake.operators.latest import get_daily_songs, get_latest_records
from tracklake.operators.ranking import top_k_per_group


def compute_song_trend(song: DataFrame) -> DataFrame:
    """Compute each song's daily popularity, change since last observed and 7-day moving average."""
    window = Window.partitionBy("song_id").orderBy("day_no")
    popularity = col("popularity").cast("long")
    return (
        get_daily_songs(drop_null_rows(song, "popularity"), "popularity")
        .withColumn("day_no", unix_date("snapshot_date"))
        .select(
            "song_id",
            "snapshot_date",
            "popularity",
            (popularity - lag(popularity).over(window)).alias("popularity_change"),
            avg("popularity").over(window.rangeBetween(-6, 0)).alias("avg_7d"),
        )
    )


def find_weekly_movers(song: DataFrame, n: int = 10) -> DataFrame:
    """Find each week's top ``n`` songs by week-over-week popularity change, in each direction."""
    valid_songs = drop_null_rows(song, "song_id", "popularity")
    weekly_songs = get_latest_records(
        valid_songs.withColumn("week_start", week_start(col("snapshot_at"))),
        ["song_id", "week_start"],
        ["popularity"],
    )
    window = Window.partitionBy("song_id").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(window) == date_sub("week_start", 7)
    change = col("popularity_change")
    movers = (
        weekly_songs.withColumn(
            "previous_popularity",
            when(is_consecutive_week, lag("popularity").over(window)),
        )
        .withColumn(
            "popularity_change",
            col("popularity").cast("long") - col("previous_popularity"),
        )
        .where(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
    )
    keys = ["week_start", "direction"]
    return top_k_per_group(
        movers, keys, [F.abs(change).desc(), "song_id"], n, "mover_rank"
    ).select(
        *keys,
        "mover_rank",
        "song_id",
        "popularity",
        "previous_popularity",
        "popularity_change"
    )
