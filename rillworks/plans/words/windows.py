"""Event-time word aggregations: final daily counts and trending words in sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from rillworks.functions.instants import HOUR
from rillworks.functions.numbers import floor_divide
from rillworks.operators.ranking import top_n_per_group
from rillworks.plans.words.counts import explode_words
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.lateness import (
    CURRENT_WATERMARK_CONF,
    ClosedDaysSink,
    count_per_day,
)
from rillworks.streaming.replay import Replay
from rillworks.streaming.revision import (
    IS_NEW,
    PERIOD,
    IncrementalRecomputeSink,
    AffectedPeriods,
)
from rillworks.streaming.tuning import LARGE_STATE_CONF

# Event time is bucketed into periods. Each period starts a window, identified by the period index.
SLIDE = 3 * HOUR
PERIODS_PER_WINDOW = 2
TRENDING_WORDS_LIMIT = 10

# Windows at offsets <= 0 contain the period; windows at positive offsets use it in their baseline.
_PERIOD_OFFSETS = range(1 - PERIODS_PER_WINDOW, PERIODS_PER_WINDOW + 1)


@stream_job(
    "word_counts_daily_watermark",
    ClosedDaysSink(),
    conf={**LARGE_STATE_CONF, **CURRENT_WATERMARK_CONF},
)
def daily_counts_job(feeds: Feeds, delay: str = "1 day") -> DataFrame:
    """Append each event day's word counts once the watermark passes it, then evict its state."""

    def explode_words_with_time(records: DataFrame) -> DataFrame:
        return explode_words(records, "event_time", "window_start")

    return count_per_day(
        feeds.topic(TEXT_MESSAGES), delay, "value", counted=explode_words_with_time
    )


def word_counts_daily_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded text topic as one backlog and return word counts for finalized days."""
    return Replay(spark, data_dir).run(daily_counts_job)


def explode_words_with_period(records: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with its period index."""
    with_period = records.withColumn(
        PERIOD, floor_divide(unix_micros("timestamp"), SLIDE)
    )
    return explode_words(with_period, PERIOD)


def count_words_by_period(timed: DataFrame) -> DataFrame:
    return timed.groupBy(PERIOD, "value").count()


def rank_trending_words(counts: DataFrame) -> DataFrame:
    """Rank each window's words by ``lift``: count / (count in the preceding interval + 1).

    ``counts`` may have several rows per period and word. Rows are repartitioned by word before
    being exploded to the windows they affect, so each row is shuffled only once.
    """
    exploded = counts.repartition("value").withColumn(
        "distance", explode(lit([*_PERIOD_OFFSETS]))
    )
    in_window = col("distance") <= 0
    window_counts = exploded.groupBy(
        (col(PERIOD) + col("distance")).alias("window"), "value"
    ).agg(
        F.sum(when(in_window, col("count")).otherwise(0)).alias("n"),
        F.sum(when(in_window, 0).otherwise(col("count"))).alias("n_before"),
    )
    with_lift = window_counts.filter(col("n") > 0).withColumn(
        "lift", col("n") / (col("n_before") + 1)
    )
    return top_n_per_group(
        with_lift, ["window"], [desc("lift"), asc("value")], TRENDING_WORDS_LIMIT
    )


def rerank_affected_windows(counts: DataFrame) -> DataFrame:
    """Re-rank the windows affected by new counts, using only the periods they depend on."""
    affected = AffectedPeriods(counts.filter(IS_NEW))
    before = -_PERIOD_OFFSETS[0]
    after = _PERIOD_OFFSETS[-1]
    ranked = rank_trending_words(
        counts.filter(affected.around(before + after, before + after))
    )
    return ranked.filter(affected.around(before, after, "window"))


def select_with_window_start(ranked: DataFrame) -> DataFrame:
    window_start = timestamp_micros(col("window") * SLIDE).alias("window_start")
    return ranked.select(window_start, "place", "value", "n", "n_before", "lift")


@stream_job(
    "word_trending_sliding_window",
    IncrementalRecomputeSink(
        ["window", "place"],
        rank_trending_words,
        rerank_affected_windows,
        condense=count_words_by_period,
    ),
    view=select_with_window_start,
)
def trending_job(feeds: Feeds) -> DataFrame:
    """Maintain the top ten trending words per six-hour window, updated as late records arrive."""
    return explode_words_with_period(feeds.topic(TEXT_MESSAGES))


def word_trending_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded text topic over two runs and return the trending words per window."""
    return Replay(spark, data_dir).run_in_halves(trending_job, TEXT_MESSAGES)
