"""Approximate word statistics with bounded state. Only per-task sketches are shuffled and merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from rillworks.functions.instants import utc_date
from rillworks.functions.text import decode_utf8, words
from rillworks.operators.parallelism import salt_key
from rillworks.plans.words.counts import explode_words
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import OverwriteSink

# A HyperLogLog sketch with 2**14 registers takes 16 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A word is frequent if it accounts for at least 1 / FREQUENT_ONE_IN of all occurrences.
FREQUENT_ONE_IN = 1_000
_MAX_ITEMS_TRACKED = 12 * FREQUENT_ONE_IN


def _distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch of non-null values, hashed first because the sketch skips empty ones."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K)


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Count records and build HLL sketches of words and senders per UTC arrival date and salt."""
    with_date = records.withColumn("arrival_date", utc_date(col("arrived_at")))
    exploded = with_date.select(
        "arrival_date",
        "key",
        posexplode_outer(words(decode_utf8(col("value")))).alias("at", "word"),
    )
    is_record_start = coalesce("at", lit(0)) == 0
    return exploded.groupBy("arrival_date", salt_key()).agg(
        count_if(is_record_start).alias("records"),
        _distinct_sketch(col("word")).alias("words"),
        _distinct_sketch(when(is_record_start, col("key"))).alias("senders"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from the sketches. The cumulative window has one row per day."""
    daily_sketches = sketches.groupBy("arrival_date").agg(
        F.sum("records").alias("records"),
        *(hll_union_agg(name).alias(name) for name in ("words", "senders")),
    )
    cumulative_sketch = hll_union_agg("words").over(Window.orderBy("arrival_date"))
    return daily_sketches.select(
        "arrival_date",
        "records",
        hll_sketch_estimate("words").alias("words"),
        hll_sketch_estimate(cumulative_sketch).alias("words_so_far"),
        hll_sketch_estimate("senders").alias("senders"),
    )


@stream_job(
    "distinct_words_daily_approx",
    OverwriteSink(finish=estimate_distinct_counts),
    few_groups=True,
)
def vocabulary_job(feeds: Feeds) -> DataFrame:
    """Estimate each day's distinct words and senders, and the cumulative vocabulary size."""
    return build_daily_sketches(feeds.topic(TEXT_MESSAGES))


def distinct_words_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic and return the approximate distinct counts per arrival date."""
    return Replay(spark, data_dir).run(vocabulary_job)


def build_word_sketches(records: DataFrame) -> DataFrame:
    """Count words and build a frequent-items sketch per salt bucket."""
    sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(_MAX_ITEMS_TRACKED)
    )
    by_salt = explode_words(records).groupBy(salt_key())
    return by_salt.agg(sketch.alias("sketch"), count("*").alias("words"))


def estimate_frequent_words(sketches: DataFrame) -> DataFrame:
    """Merge the per-salt sketches and return the frequent words with their estimated counts.

    The sketch never underestimates, so no frequent word is missed. It overestimates by at most
    ``3.5 * total_words / number of counters``, which is under a third of the threshold.
    """
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(_MAX_ITEMS_TRACKED)
    )
    top_k = call_function("approx_top_k_estimate", merged, lit(2 * FREQUENT_ONE_IN))
    # Group by a constant so that empty input yields no rows; an ungrouped merge would fail.
    single_group = sketches.groupBy(lit(True))
    summary = single_group.agg(top_k.alias("top"), F.sum("words").alias("total_words"))
    candidates = summary.select(inline("top").alias("value", "n"), "total_words")
    return candidates.filter(col("n") >= col("total_words") / FREQUENT_ONE_IN)


@stream_job(
    "frequent_words_approx",
    OverwriteSink(finish=estimate_frequent_words),
    few_groups=True,
)
def frequent_words_job(feeds: Feeds) -> DataFrame:
    """Track the frequent words of the text topic in bounded memory."""
    return build_word_sketches(feeds.topic(TEXT_MESSAGES))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic in several batches and return its frequent words."""
    return Replay(spark, data_dir).run_in_batches(frequent_words_job, TEXT_MESSAGES)
