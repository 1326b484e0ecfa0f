"""Tests that sketch estimates stay within their error bounds, compared with exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from rillworks.plans.topics.traffic import PERCENTILES, topic_delay_quantiles_approx
from rillworks.plans.words import sketches
from rillworks.sources.tables import TEXT_MESSAGES
from rillworks.streaming.replay import Replay
from tests.comparison import collect_rows
from tests.tables import at, record, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic messages with a vocabulary far above sketch capacity.

    Some word counts are close to the frequency threshold.
    """
    rng = random.Random(4)
    words = [f"rare{i}" for i in range(200_000)]
    words += [f"edge{count}" for count in range(60, 260, 2) for _ in range(count)]
    rng.shuffle(words)
    rows = [
        record(
            " ".join(words[i : i + 8]), i, f"u{i}", at(-rng.expovariate(1)), at(i % 3)
        )
        for i in range(0, len(words), 8)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), text_messages=rows)


@pytest.fixture(params=["recorded_dir", "awkward_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_records(folder, table="text_messages"):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def extract_words(rows):
    texts = (
        row["value"].decode(errors="replace")
        for row in rows
        if row["value"] is not None
    )
    return [word for text in texts for word in text.split(" ")]


def test_distinct_counts_are_within_five_percent(spark, folder):
    rows_by_day, seen_words = defaultdict(list), set()
    for row in read_records(folder):
        rows_by_day[row["arrived_at"].date()].append(row)
    estimates = sorted(
        collect_rows(sketches.distinct_words_daily_approx(spark, folder))
    )
    assert [row[:2] for row in estimates] == sorted(
        (day, len(rows)) for day, rows in rows_by_day.items()
    )
    for day, _, *approx_counts in estimates:
        words = set(extract_words(rows_by_day[day]))
        senders = {row["key"] for row in rows_by_day[day]} - {None}
        seen_words |= words
        assert approx_counts == pytest.approx(
            [len(words), len(seen_words), len(senders)], rel=0.05
        )


def test_reports_all_frequent_words_and_excludes_rare_words(spark, folder):
    exact_counts = Counter(extract_words(read_records(folder)))
    total = exact_counts.total()
    estimates = collect_rows(sketches.frequent_words_approx(spark, folder))
    assert {word for word, n in exact_counts.items() if n * 1000 >= total} <= {
        row[0] for row in estimates
    }
    for word, n, total_words in estimates:
        assert total_words == total
        assert exact_counts[word] >= total / 2000 >= abs(n - exact_counts[word])


@pytest.mark.parametrize("job", [sketches.frequent_words_job, sketches.vocabulary_job])
def test_sketch_state_size_is_bounded_for_large_vocabulary(spark, crowded_dir, job):
    replay = Replay(spark, crowded_dir)
    (run,) = replay.play(job, replay.in_parts(TEXT_MESSAGES))
    for progress in run.query.recentProgress:
        (state,) = progress.stateOperators or [None]
        assert (
            state is None
            or state.customMetrics["stateOnCurrentVersionSizeBytes"] < 600_000
        )


def test_delay_percentiles_are_within_rank_error(spark, folder):
    delays = defaultdict(list)
    for row in read_records(folder) + read_records(folder, "person_messages"):
        delay_ms = (row["arrived_at"] - row["timestamp"]) // timedelta(milliseconds=1)
        delays[row["topic"], row["arrived_at"].date()].append(delay_ms)
    results = collect_rows(topic_delay_quantiles_approx(spark, folder))
    assert len(results) == len(delays)
    for topic, day, count, *quantiles, max_delay in results:
        sorted_delays = sorted(delays[topic, day])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        assert quantiles == sorted(quantiles)
        for percentile, value in zip(PERCENTILES, quantiles, strict=True):
            ranks = range(
                bisect_left(sorted_delays, value) + 1,
                bisect_right(sorted_delays, value) + 1,
            )
            assert (
                min(abs(rank - percentile / 100 * count) for rank in ranks)
                <= 0.002 * count + 1
            )
