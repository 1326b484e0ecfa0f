"""Console sink for inspecting a stream."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, make_valid_utf8, monotonically_increasing_id

from rillworks.storage import Location
from rillworks.streaming.sinks import BatchSink, BatchWriter, Transform, identity

TRANSCRIPT_SCHEMA = (
    "batch_no bigint, batch_rows bigint, shown_rows bigint, screen string"
)

_SEPARATOR_LINE = "-" * 43
_TRUNCATE_WIDTH = 20
_ESCAPES = {code: repr(chr(code))[1:-1] for code in range(32)}


def format_table(rows: Sequence[Sequence[str | None]], truncate: bool) -> str:
    """Format a header and rows as an ASCII table: truncated and right-aligned, or full and left-aligned."""

    def format_cell(value: str | None) -> str:
        text = "NULL" if value is None else value.translate(_ESCAPES)
        return (
            f"{text[: _TRUNCATE_WIDTH - 3]}..."
            if truncate and len(text) > _TRUNCATE_WIDTH
            else text
        )

    cells = [list(map(format_cell, row)) for row in rows]
    widths = [max(3, *map(len, column)) for column in zip(*cells)]
    align = str.rjust if truncate else str.ljust
    header, *lines = (f"|{'|'.join(map(align, row, widths))}|" for row in cells)
    border = f"+{'+'.join('-' * width for width in widths)}+"
    return "\n".join([border, header, border, *lines, border])


@dataclass(frozen=True)
class ConsoleSink(BatchSink):
    """Print each batch's ID and first ``rows`` rows, and save a transcript of the output.

    ``truncate`` limits values to twenty characters. Spark's built-in console sink collects the
    entire batch to the driver before printing; this sink collects only the rows it displays.
    """

    rows: int = 20
    truncate: bool = True
    mode: str = "append"
    finish: Transform = identity

    def open(self, folder: Location) -> BatchWriter:
        def show_batch(batch: DataFrame, batch_id: int) -> None:
            observation = Observation()
            # Sorting before the limit evaluates every partition, which stateful streams require.
            ordered = (
                self.finish(batch)
                .observe(observation, count("*").alias("rows"))
                .withColumn("_position", monotonically_increasing_id())
                .orderBy("_position")
                .drop("_position")
            )
            columns = (ordered[i] for i in range(len(ordered.columns)))
            string_cols = (make_valid_utf8(column.cast("string")) for column in columns)
            shown_rows = (
                ordered.limit(max(self.rows, 1))
                .select(*string_cols)
                .collect()[: self.rows]
            )
            table = format_table([ordered.columns, *shown_rows], self.truncate)
            if observation.get["rows"] > self.rows:
                table += f"\nonly showing top {self.rows} row{'s' * (self.rows != 1)}"
            output = (
                f"{_SEPARATOR_LINE}\nBatch: {batch_id}\n{_SEPARATOR_LINE}\n{table}\n"
            )
            print(output, flush=True)
            entry = {
                "batch_no": batch_id,
                "batch_rows": observation.get["rows"],
                "shown_rows": len(shown_rows),
                "screen": output,
            }
            (folder / f"{batch_id}.json").write_text(json.dumps(entry))

        return show_batch

    def read(self, folder: Location) -> DataFrame:
        return folder.spark.read.schema(TRANSCRIPT_SCHEMA).json(folder.path)
