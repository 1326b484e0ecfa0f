"""Fit a theme model on the text topic and use it to label incoming messages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    bround,
    col,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from rillworks.functions.text import decode_utf8
from rillworks.operators.mixture import (
    NUM_TERM_IDS,
    SMOOTHING,
    fit_mixture_counts,
    membership_probabilities,
    term_id,
    encode_term_ids,
)
from rillworks.operators.parallelism import ensure_scan_parallelism
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.storage import materialize
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import AppendSink

NUM_THEMES = 8
TERMS_PER_THEME_NAME = 5

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def terms(value: Column) -> Column:
    """Extract a message's distinct terms, ignoring case and punctuation as irrelevant to themes."""
    return array_distinct(
        regexp_extract_all(lower(decode_utf8(value)), lit(_TERM_PATTERN), 0)
    )


@dataclass(frozen=True)
class ThemeModel:
    """Fitted theme ``names`` and expected ``counts`` per theme: messages first, then terms by id."""

    names: list[str]
    counts: np.ndarray

    def label(self, records: DataFrame) -> DataFrame:
        """Return each record's most likely theme and its probability; null if it has no terms."""
        encoded = records.withColumn("ids", encode_term_ids(terms(col("value"))))
        scored = encoded.withColumn(
            "shares", membership_probabilities(col("ids"), self.counts)
        )
        confidence = when(size("ids") > 1, array_max("shares"))
        theme = (array_position("shares", confidence) - 1).cast("int")
        return scored.select(
            "partition_no",
            "offset_no",
            theme.alias("theme"),
            get(lit(self.names), theme).alias("theme_words"),
            bround(confidence, 4).alias("confidence"),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "theme": range(len(self.names)),
            "name": self.names,
            "counts": [column.tobytes() for column in self.counts.T.astype("<f8")],
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, table: DataFrame) -> ThemeModel:
        columns = table.toArrow().sort_by("theme").to_pydict()
        return cls(
            columns["name"],
            np.frombuffer(b"".join(columns["counts"]), "<f8")
            .reshape(-1, NUM_TERM_IDS)
            .T,
        )


def fit_theme_model(records: DataFrame, themes: int = NUM_THEMES) -> ThemeModel:
    """Fit the model on every term of all ``records``, tokenizing them only once."""
    tokenized = ensure_scan_parallelism(records.select("value")).select(
        terms(col("value")).alias("terms")
    )
    messages = materialize(
        tokenized.withColumn("ids", encode_term_ids(col("terms"))), "theme-messages"
    )
    counts = fit_mixture_counts(messages.filter(size("ids") > 1), themes)
    return ThemeModel(_build_theme_names(messages, counts), counts)


def _build_theme_names(messages: DataFrame, counts: np.ndarray) -> list[str]:
    """Name each theme after its most distinctive term ids, using the most common term per id."""
    smoothed = counts[1:] + SMOOTHING
    theme_probs = smoothed / smoothed.sum(axis=0)
    corpus_probs = smoothed.sum(axis=1, keepdims=True) / smoothed.sum()
    top_ids = (
        1
        + np.argsort(-counts[1:] * np.log(theme_probs / corpus_probs), axis=0)[
            :TERMS_PER_THEME_NAME
        ].T
    )
    term_by_id = dict(
        messages.select(explode("terms").alias("term"))
        .withColumn("id", term_id(col("term")))
        .filter(col("id").isin(top_ids.ravel().tolist()))
        .groupBy("id", "term")
        .count()
        .groupBy("id")
        .agg(F.max(struct("count", "term"))["term"])
        .collect()
    )
    return [
        " ".join(term_by_id[i] for i in ids if i in term_by_id)
        for ids in top_ids.tolist()
    ]


@stream_job("message_themes", AppendSink())
def themes_job(feeds: Feeds, themes: int = NUM_THEMES) -> DataFrame:
    """Label each message of the text topic with its theme.

    The model is fitted on the recorded topic on the first run and persisted with the checkpoint,
    so theme ids are stable across restarts.
    """

    def fit_model() -> DataFrame:
        return fit_theme_model(feeds.table(TEXT_MESSAGES), themes).to_table(feeds.spark)

    return ThemeModel.from_table(feeds.kept("themes", fit_model)).label(
        feeds.topic(TEXT_MESSAGES)
    )


def message_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight themes on the recorded text topic, then replay it and label every record."""
    return Replay(spark, data_dir).run(themes_job)
