"""Registry of streaming jobs and batch reports, and a runner for configured jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rillworks.plans import recording
from rillworks.plans.crime import clusters, convictions, forecast, history, publishing
from rillworks.plans.crime import quality as crime_quality
from rillworks.plans.crime import repair as crime_repair
from rillworks.plans.crime import reports, totals
from rillworks.plans.people import lateness, linking, messages, profiles, records
from rillworks.plans.people import quality as person_quality
from rillworks.plans.people import repair as person_repair
from rillworks.plans.topics import positions, senders, sessions, text, traffic
from rillworks.plans.words import counts, sketches, themes, windows
from rillworks.settings import Settings, SettingsError
from rillworks.sources.tables import (
    CRIME_DROP_LINES,
    CRIME_RECORDS,
    PERSON_MESSAGES,
    READER_OFFSETS,
    TEXT_MESSAGES,
    TOPICS,
    Table,
)
from rillworks.streaming.jobs import StreamJob, await_jobs


@dataclass(frozen=True)
class Report:
    """A batch report that applies ``plan`` to stored ``tables`` with the configured parameters."""

    name: str
    plan: Callable[..., DataFrame]
    tables: Sequence[Table]

    def compute(self, spark: SparkSession, settings: Settings) -> DataFrame:
        inputs = (
            table.read_path(spark, settings.table_path(table)) for table in self.tables
        )
        return self.plan(*inputs, **settings.parameters(self.name, self.plan))


JOBS: dict[str, StreamJob] = {
    job.name: job
    for job in (
        convictions.convictions_job,
        convictions.convictions_lineage_job,
        convictions.selection_job,
        totals.category_totals_job,
        totals.category_history_job,
        totals.year_totals_job,
        totals.city_month_totals_job,
        history.figures_job,
        history.city_lookup_job,
        history.record_high_job,
        crime_quality.validation_job,
        crime_repair.repair_job,
        publishing.report_job,
        publishing.publish_job,
        text.text_job,
        text.archive_job,
        text.deduplication_job,
        positions.subscriber_job,
        positions.resume_from_offsets_job,
        traffic.traffic_job,
        traffic.delay_quantiles_job,
        senders.clock_faults_job,
        sessions.sessions_job,
        sessions.closed_sessions_job,
        recording.intake_job,
        recording.text_recording_job,
        recording.person_recording_job,
        counts.word_counts_job,
        counts.count_history_job,
        counts.count_table_job,
        counts.top_words_job,
        windows.daily_counts_job,
        windows.trending_job,
        sketches.vocabulary_job,
        sketches.frequent_words_job,
        themes.themes_job,
        records.person_job,
        records.birth_year_job,
        person_quality.validation_job,
        person_repair.repair_job,
        lateness.daily_counts_job,
        lateness.late_filter_job,
        profiles.profiles_job,
        messages.sender_names_job,
        messages.follow_ups_job,
    )
}

REPORTS: dict[str, Report] = {
    report.name: report
    for report in (
        Report(
            "crime_category_year_trend", reports.compute_year_trend, [CRIME_RECORDS]
        ),
        Report(
            "crime_category_rollup", reports.compute_category_rollup, [CRIME_RECORDS]
        ),
        Report("crime_top_areas", reports.rank_top_areas, [CRIME_RECORDS]),
        Report(
            "crime_rolling_year", reports.compute_rolling_year_totals, [CRIME_RECORDS]
        ),
        Report("crime_drop_file_audit", crime_quality.audit_files, [CRIME_DROP_LINES]),
        Report(
            "crime_reporting_gaps",
            crime_quality.reporting_gaps,
            [CRIME_RECORDS, CRIME_DROP_LINES],
        ),
        Report("crime_restated_totals", history.restated_totals, [CRIME_DROP_LINES]),
        Report("crime_area_forecast", forecast.forecast_year, [CRIME_RECORDS]),
        Report("crime_area_clusters", clusters.cluster_areas, [CRIME_RECORDS]),
        Report(
            "topic_reader_lag",
            positions.compute_reader_lag,
            [TEXT_MESSAGES, READER_OFFSETS],
        ),
        Report("topic_offset_gaps", positions.find_offset_gaps, TOPICS),
        Report("topic_partition_balance", senders.compute_partition_skew, TOPICS),
        Report("watermark_delay_losses", traffic.count_watermark_losses, TOPICS),
        Report(
            "person_field_census", person_quality.profile_json_fields, [PERSON_MESSAGES]
        ),
        Report(
            "person_change_history", profiles.build_change_history, [PERSON_MESSAGES]
        ),
        Report("person_linked_senders", linking.link_senders, [PERSON_MESSAGES]),
    )
}


def validate_parameter_names(settings: Settings) -> None:
    """Reject parameters configured for an unknown job or report, as they would have no effect."""
    if unknown_names := sorted(set(settings.jobs) - {*JOBS, *REPORTS}):
        raise SettingsError(
            f"the settings name unknown jobs: {', '.join(unknown_names)}"
        )


def run_jobs(
    spark: SparkSession,
    settings: Settings,
    jobs: Iterable[StreamJob],
    until_drained: bool = False,
) -> None:
    """Run ``jobs`` concurrently. If one fails or the process is interrupted, all are stopped."""
    validate_parameter_names(settings)
    with ExitStack() as stack:
        await_jobs(
            [
                stack.enter_context(job.start(spark, settings, until_drained))
                for job in jobs
            ]
        )
