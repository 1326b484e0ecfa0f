"""Tests for the Kafka source, using a fake connector that echoes its options as a record."""

import json
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from rillworks.plans.recording import text_recording_job
from rillworks.plans.topics.positions import resume_from_offsets_job
from rillworks.plans.topics.traffic import traffic_job
from rillworks.settings import BatchSettings, TopicSettings
from rillworks.sources import topics
from rillworks.sources.tables import READER_OFFSETS, RECORD_SCHEMA
from tests.running import append_input_rows, run_to_completion
from tests.tables import at


@pytest.fixture
def with_broker(spark, settings, monkeypatch, tmp_path):
    class SingleRecordReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            timestamp = datetime(2024, 3, 1, tzinfo=UTC)
            value = json.dumps(options).encode()
            timestamp_type = int(options.get("stamped_by", 1))
            self.record = (
                None,
                value,
                options["subscribe"],
                1,
                7,
                timestamp,
                timestamp_type,
            )

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"read": 1}), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.record][start["read"] : end["read"]])

    class JsonFileWriter(DataSourceStreamWriter):
        def __init__(self, options):
            self.address = [options["kafka.bootstrap.servers"], options["topic"]]

        def write(self, rows):
            for row in rows:
                message = [*self.address, row.key.decode(), row.value.decode()]
                (tmp_path / "sent.json").write_text(json.dumps(message))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int"
            )

        def simpleStreamReader(self, schema):
            return SingleRecordReader(dict(self.options))

        def streamWriter(self, schema, overwrite):
            return JsonFileWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(topics, "CONNECTOR", FakeKafkaDataSource.name())
    return replace(
        settings,
        topics=TopicSettings("broker.invalid:9092", options={"minPartitions": 64}),
    )


def test_passes_settings_to_connector_and_applies_record_schema(spark, with_broker):
    settings = replace(with_broker, batches=BatchSettings(max_records=500))
    recorded_df = run_to_completion(spark, settings, text_recording_job)
    assert recorded_df.schema == spark.createDataFrame([], RECORD_SCHEMA).schema
    (row,) = recorded_df.collect()
    assert (row.partition_no, row.offset_no, row.arrived_at) == (1, 7, row.timestamp)
    assert json.loads(row.value) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "chat-lines",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "500",
        "minpartitions": "64",
    }


def test_arrival_time_falls_back_to_read_time_for_producer_timestamps(
    spark, with_broker, caplog
):
    settings = replace(
        with_broker, topics=replace(with_broker.topics, options={"stamped_by": 0})
    )
    started_at = datetime.now().replace(microsecond=0)
    arrived_at = (
        run_to_completion(spark, settings, text_recording_job).first().arrived_at
    )
    assert started_at <= arrived_at <= datetime.now()
    assert "LogAppendTime" in caplog.text


def test_multiple_topics_share_one_subscription(spark, with_broker):
    assert (
        run_to_completion(spark, with_broker, traffic_job).first().topic
        == "chat-lines,people"
    )


@pytest.mark.parametrize(
    ("parameters", "start"),
    [({}, "earliest"), ({"partitions": 2}, '{"chat-lines": {"0": -2, "1": 7}}')],
)
def test_resume_seeks_to_saved_offsets_when_partition_count_is_known(
    spark, with_broker, parameters, start
):
    append_input_rows(
        with_broker, READER_OFFSETS, [("archive", 1, 7, at()), ("archive", 99, 3, at())]
    )
    settings = replace(with_broker, jobs={resume_from_offsets_job.name: parameters})
    options = json.loads(
        run_to_completion(spark, settings, resume_from_offsets_job).first().value
    )
    assert options["startingoffsets"] == start
