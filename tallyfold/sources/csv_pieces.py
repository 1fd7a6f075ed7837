"""Split large CSV files at row boundaries, with support for multiline values.

A task that starts mid-file cannot tell whether it is inside a quoted field, so it scans its byte
range for both initial quote states. A window over the file's ranges then resolves the actual state.
"""

from __future__ import annotations

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_END = re.compile(b"[\r\n]")

_QUOTE_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "offset": pa.int64(),
        "first_line": pa.int64(),
        "ends_quoted": pa.bool_(),
        "ends_quoted_if_begun": pa.bool_(),
        "first_row_if_begun": pa.int64(),
    }
)


class QuoteScan(NamedTuple):
    """The final quote state of a byte range, for both possible initial states.

    The ``*_if_begun`` fields assume the range starts inside a quoted field. Its first row then
    starts after the row containing that field, or is None if that row does not end in the range.
    """

    ends_quoted: bool
    ends_quoted_if_begun: bool
    first_row_if_begun: int | None


def cut_at_rows(
    ranges: DataFrame, opener: Callable, range_bytes: int, block_bytes: int
) -> DataFrame:
    """Return splits (``path``, ``start``, ``stop``) that cover each row of a file exactly once.

    ``ranges`` has one row per file and ``offset`` (each multiple of ``range_bytes``), with the
    ``delimiter`` and the file metadata ``opener`` needs. If any range fails to scan, the file is
    left as a single split, so its reader encounters the error and no data is silently skipped.
    """
    scan_partition = partial(
        _scan_byte_ranges,
        opener=opener,
        range_bytes=range_bytes,
        block_bytes=block_bytes,
    )
    file_window = Window.partitionBy("path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A range with the same final state for both initial states makes earlier ranges irrelevant.
    # Any other range either preserves or toggles the quote state.
    flips = F.coalesce(F.count_if("ends_quoted").over(preceding_window), F.lit(0))
    flips_at_reset = F.max(
        F.expr("IF(ends_quoted = ends_quoted_if_begun, flips, 0)")
    ).over(preceding_window)
    start = (
        F.when(F.col("offset") == 0, 0)
        .when(F.bool_or(F.isnull("first_line")).over(file_window), None)
        .when((F.col("flips") - flips_at_reset) % 2 == 1, F.col("first_row_if_begun"))
        .otherwise(F.col("first_line"))
    )
    return (
        ranges.mapInArrow(scan_partition, from_arrow_schema(_QUOTE_SCAN_SCHEMA))
        .withColumn("flips", flips)
        .withColumn("start", start)
        .where("start IS NOT NULL")
        .select(
            "path",
            "start",
            F.coalesce(F.lead("start").over(file_window), "size").alias("stop"),
        )
        .where("start < stop")
    )


def scan_quotes(
    stream: pa.NativeFile, delimiter: str, block_bytes: int, offset: int = 0
) -> QuoteScan:
    """Track the quote state through a line-aligned stream that starts at ``offset`` in its file."""
    quoted = False
    quoted_if_begun = True
    first_row = None
    for block in _iter_line_aligned_blocks(stream, block_bytes):
        if not offset and block.startswith(BOM_UTF8):
            block = block.removeprefix(BOM_UTF8)
            offset = len(BOM_UTF8)
        data = np.frombuffer(b"\n" + block, np.uint8)
        run_offsets, at_field_start = _find_odd_quote_runs(data, delimiter)
        states = _compute_quote_states(at_field_start, quoted_if_begun)
        if first_row is None:
            line_ends = np.flatnonzero(np.isin(data, list(b"\r\n")))[1:]
            row_ends = line_ends[~states[np.searchsorted(run_offsets, line_ends)]]
            first_row = offset + int(row_ends[0]) if len(row_ends) else None
        quoted = bool(_compute_quote_states(at_field_start, quoted)[-1])
        quoted_if_begun = bool(states[-1])
        offset += len(block)
    return QuoteScan(quoted, quoted_if_begun, first_row)


def _find_odd_quote_runs(
    data: np.ndarray, delimiter: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset before each odd-length quote run and whether the run could start a field.

    Even-length runs do not change the quote state.
    """
    edges = np.flatnonzero(np.diff(data == ord('"'), append=False))
    preceding_offsets = edges[0::2]
    run_ends = edges[1::2]
    run_offsets = preceding_offsets[(run_ends - preceding_offsets) % 2 == 1]
    return run_offsets, np.isin(data[run_offsets], list(f"\r\n{delimiter}".encode()))


def _compute_quote_states(
    at_field_start: np.ndarray, starts_quoted: bool
) -> np.ndarray:
    """Return the initial quote state followed by the state after each odd-length quote run.

    Inside a quoted field, any such run closes it. Outside, only a run at the start of a field opens
    one, and others are literal text. So a run at a field start toggles the state, and any other
    run resets it to unquoted.
    """
    run_indices = np.arange(len(at_field_start))
    last_reset = np.maximum.accumulate(
        np.where(at_field_start, -1 - starts_quoted, run_indices)
    )
    return np.r_[starts_quoted, (run_indices - last_reset) % 2 == 1]


def _iter_line_aligned_blocks(
    stream: pa.NativeFile, block_bytes: int
) -> Iterator[bytes]:
    remainder = b""
    while chunk := stream.read(block_bytes):
        data = remainder + chunk
        end = max(data.rfind(b"\n"), data.rfind(b"\r")) + 1
        if len(remainder := data[end:]) > block_bytes:
            raise ValueError("a line is longer than a block")
        yield data[:end]
    yield remainder


def _find_line_start(source: pa.NativeFile, offset: int, block_bytes: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not 0 < offset < source.size():
        return min(offset, source.size())
    if line_end := LINE_END.search(source.read_at(block_bytes, offset - 1)):
        return offset + line_end.start()
    if offset + block_bytes <= source.size():
        raise ValueError("a line is longer than a block")
    return source.size()


def _scan_byte_ranges(
    batches: Iterator[pa.RecordBatch],
    opener: Callable,
    range_bytes: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        try:
            with opener(file) as source:
                bounds = file["offset"], file["offset"] + range_bytes
                start, stop = (
                    _find_line_start(source, bound, block_bytes) for bound in bounds
                )
                stream = source.get_stream(start, stop - start)
                scan_result = scan_quotes(
                    stream, file["delimiter"], block_bytes, start
                )._asdict()
        except (pa.ArrowException, OSError, ValueError):
            # Only the rest of the file is left unsplit: this range and all later ones are merged
            # into the preceding split, while earlier split boundaries are preserved.
            start, scan_result = None, {}
        yield pa.RecordBatch.from_pylist(
            [{**file, **scan_result, "first_line": start}], _QUOTE_SCAN_SCHEMA
        )
