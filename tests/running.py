"""Test helpers for appending input and running a job as an operator would, one run at a time."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rillworks.catalog import run_jobs
from rillworks.settings import Settings
from rillworks.sources.tables import Table
from rillworks.streaming.jobs import StreamJob
from tests.tables import write_file


def append_input_rows(settings: Settings, table: Table, rows: Iterable[tuple]) -> None:
    write_file(
        Path(settings.table_path(table)) / f"{uuid.uuid4().hex}.parquet",
        table.name,
        rows,
    )


def run_to_completion(
    spark: SparkSession, settings: Settings, job: StreamJob
) -> DataFrame:
    """Run ``job`` until all available input is processed and return its result."""
    run_jobs(spark, settings, [job], until_drained=True)
    return job.result(spark, settings)


def start_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each test that uses the calling fixture.

    Several checks run concurrently because a small stream leaves most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max(1, os.cpu_count() // 2))
    yield {item.name: pool.submit(check, **item.callspec.params) for item in tests}
    pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def track_task_metric(spark: SparkSession, metric: str) -> Callable[[], int]:
    """Return a function that sums a task ``metric`` over the stages run since this call."""
    spark_context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        stages = spark_context.statusStore().stageList(
            [], False, False, no_quantiles, []
        )
        return map(stages.apply, range(stages.size()))

    baseline_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )

    def sum_metric() -> int:
        new_stages = takewhile(
            lambda stage: stage.stageId() > baseline_stage_id,
            iter_stages_newest_first(),
        )
        return sum(getattr(stage, metric)() for stage in new_stages)

    return sum_metric
