"""Running word counts on the text topic.

Each task pre-aggregates its counts before the shuffle, so a frequent word costs one row per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    row_number,
)

from rillworks.functions.instants import utc_date
from rillworks.functions.text import decode_utf8, words
from rillworks.settings import Settings
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.storage import write_and_reload
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import DELIVERY_CUTOFF, Replay
from rillworks.streaming.sinks import (
    AccumulatingSink,
    SnapshotHistorySink,
    OverwriteSink,
    UpsertSink,
)
from rillworks.streaming.tuning import LARGE_STATE_CONF

TOP_WORDS_LIMIT = 20


def explode_words(records: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Explode each record into one row per word, with the word in ``value``."""
    return records.select(
        *extra_cols, explode(words(decode_utf8(col("value")))).alias("value")
    )


def count_words(records: DataFrame) -> DataFrame:
    """Return each word as ``value`` with its occurrence count ``n``."""
    return explode_words(records).groupBy("value").agg(count("*").alias("n"))


@stream_job("word_counts_stream", OverwriteSink(), conf=LARGE_STATE_CONF)
def word_counts_job(feeds: Feeds) -> DataFrame:
    """Count every word on the text topic and publish the complete counts after each batch.

    The counts are never finalized, so Spark rejects this query in append output mode.
    """
    return count_words(feeds.topic(TEXT_MESSAGES))


def word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic and return the latest published word counts."""
    return Replay(spark, data_dir).run(word_counts_job)


def word_counts_resume(
    spark: SparkSession, data_dir: str, stop_at: datetime = DELIVERY_CUTOFF
) -> DataFrame:
    """Count the words that arrived before ``stop_at``, stop, then resume from the checkpoint.

    Returns each word's count after the first run and its final count.
    """
    replay = Replay(spark, data_dir)
    before, after = replay.split_at(TEXT_MESSAGES, stop_at)
    replay.play(word_counts_job, [before])
    published_counts = replay.result(word_counts_job).withColumnRenamed(
        "n", "n_at_stop"
    )
    counts_at_stop = write_and_reload(published_counts, replay.work / "at_stop")
    final_counts = replay.run(word_counts_job, [after])
    return final_counts.join(counts_at_stop, "value", "left").select(
        "value", coalesce("n_at_stop", lit(0)).alias("n_at_stop"), "n"
    )


def audit_counts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Reconcile the word count job's checkpointed state with its published output.

    ``n`` comes from the checkpoint's state and ``n_published`` from the output. Run this on a
    stopped job after restoring or moving either directory: any mismatch means that the checkpoint
    and the output are out of sync.
    """
    published_counts = word_counts_job.result(spark, settings).withColumnRenamed(
        "n", "n_published"
    )
    state = word_counts_job.state(spark, settings)
    state_counts = state.select("key.value", col("value.count").alias("n"))
    return state_counts.join(published_counts, "value", "full")


def word_counts_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the word count job, then run ``audit_counts`` on its checkpoint and output."""
    replay = Replay(spark, data_dir)
    replay.play(word_counts_job)
    return audit_counts(spark, replay.settings)


def _drop_null_words(counts: DataFrame) -> DataFrame:
    return counts.filter(col("value").isNotNull())


@stream_job(
    "word_counts_by_batch",
    SnapshotHistorySink(
        "arrival_date", label_from="last_arrival", finish=_drop_null_words
    ),
    conf=LARGE_STATE_CONF,
)
def count_history_job(feeds: Feeds) -> DataFrame:
    """Snapshot the cumulative word counts at the end of each arrival date."""
    # Null values are counted under a null word so that they still advance the snapshot date.
    exploded = feeds.topic(TEXT_MESSAGES).select(
        "arrived_at", explode_outer(words(decode_utf8(col("value")))).alias("value")
    )
    return exploded.groupBy("value").agg(
        count("*").alias("n"), utc_date(F.max("arrived_at")).alias("last_arrival")
    )


def word_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic in daily batches and return the running counts after each day."""
    replay = Replay(spark, data_dir)
    return replay.run(
        count_history_job, replay.daily(TEXT_MESSAGES, "value", "arrived_at")
    )


# The emitted totals only increase, so the highest is the latest and the upsert is idempotent.
@stream_job(
    "word_counts_upsert_table", UpsertSink(["value"], rank=["n"]), conf=LARGE_STATE_CONF
)
def count_table_job(feeds: Feeds) -> DataFrame:
    """Maintain a large word-count table by upserting only the words updated in each batch."""
    by_word = explode_words(feeds.topic(TEXT_MESSAGES), "timestamp").groupBy("value")
    return by_word.agg(
        count("*").alias("n"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def word_counts_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic into the word-count table, in several batches over two runs."""
    return Replay(spark, data_dir).run_in_batches(
        count_table_job, TEXT_MESSAGES, with_stop=True
    )


def update_top_words(touched: DataFrame, last_list: DataFrame | None) -> DataFrame:
    """Merge a batch's updated counts with the previous top words and return the new ranking.

    Counts only increase, so a word absent from both inputs cannot have entered the ranking. This
    avoids scanning the rest of the vocabulary.
    """
    order = [desc("n"), asc("value")]
    top_words = touched.orderBy(*order).limit(TOP_WORDS_LIMIT)
    if last_list is not None:
        candidates = top_words.unionByName(last_list.drop("place")).groupBy("value")
        top_words = (
            candidates.agg(F.max("n").alias("n")).orderBy(*order).limit(TOP_WORDS_LIMIT)
        )
    return top_words.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "value", "n"
    )


def sort_by_rank(top_list: DataFrame) -> DataFrame:
    return top_list.orderBy("place")


@stream_job(
    "top_words_stream",
    AccumulatingSink(update_top_words),
    view=sort_by_rank,
    conf=LARGE_STATE_CONF,
)
def top_words_job(feeds: Feeds) -> DataFrame:
    """Maintain a ranking of the twenty most frequent words on the text topic."""
    return count_words(feeds.topic(TEXT_MESSAGES))


def top_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text topic and return its twenty most frequent words."""
    return Replay(spark, data_dir).run(top_words_job)
