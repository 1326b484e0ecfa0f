"""Ingest the live sources into the tables read by reports, replays and line-based jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillworks.sources.drop_folder import assign_line_numbers
from rillworks.sources.tables import PERSON_MESSAGES, TEXT_MESSAGES
from rillworks.streaming.feeds import Feeds
from rillworks.streaming.jobs import stream_job
from rillworks.streaming.replay import Replay
from rillworks.streaming.sinks import AppendSink, BatchAppendSink


@stream_job("text_topic_recording", AppendSink())
def text_recording_job(feeds: Feeds) -> DataFrame:
    """Ingest the raw text topic; the output serves as the text_messages table."""
    return feeds.topic(TEXT_MESSAGES)


@stream_job("person_topic_recording", AppendSink())
def person_recording_job(feeds: Feeds) -> DataFrame:
    """Ingest the raw person topic; the output serves as the person_messages table."""
    return feeds.topic(PERSON_MESSAGES)


@stream_job("crime_drop_intake", BatchAppendSink(assign_line_numbers))
def intake_job(feeds: Feeds, max_files: int = 1_000) -> DataFrame:
    """Ingest the drop folder line by line; the output serves as the crime_drop_lines table."""
    return feeds.dropped_lines(max_files)


def crime_drop_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded CSV files and return every ingested line with its file and number."""
    return (
        Replay(spark, data_dir).with_dropped_files().run(intake_job).drop("dropped_at")
    )
