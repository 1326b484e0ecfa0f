"""Helpers for selecting document ids and texts and processing them in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from rillworks.llm.arrays import sizes_to_offsets

SLICE_BYTES = 2**20
SLICE_ROWS = 4096


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def valid_text(name: str) -> Column:
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``.

    Rows with a null id are dropped, and null texts become empty strings.
    """
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        valid_text("text").alias("text"),
        *extra_cols,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows and ``SLICE_BYTES`` of text.

    A text that exceeds the byte limit gets its own slice.
    """
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_in_budget = (
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_in_budget, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def map_slices(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``func`` to each slice of ``texts``. It must return columns in ``schema`` order."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_rows):
            yield pa.record_batch(func(batch))

    return texts.mapInArrow(map_partition, schema)
