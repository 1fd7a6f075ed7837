"""Compute value counts for selected columns across files of unknown format and schema.

Each task opens its own files, so schemas need not be compatible and a corrupt file does not affect
the others. For Parquet, only the footer and the requested columns are read. CSV is streamed block
by block. Large files in either format are split across tasks unless they use file-level compression.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import stage
from tallyfold.sources.csv_pieces import LINE_END, cut_at_rows, scan_quotes
from tallyfold.sources.file_tree import FileTree, spread

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 64

# Parquet files with more rows than this are split across tasks by row group.
ROWS_PER_PIECE = 1 << 25

# Result row states: either a value count or the scan status of a file or split.
COUNTED = "counted"
SEARCHED = "searched"
UNREADABLE = "unreadable"
OTHER_FORMAT = "other_format"
_PENDING = "pending"

# Magic bytes of Parquet files and of the checksum files Hadoop writes alongside local files.
_PARQUET_MAGIC = b"PAR1"
_CHECKSUM_MAGIC = b"crc\0"

_CSV_NAME_PATTERN = re.compile(r"\.[ct]sv(\.gz|\.bz2|\.zst)?\Z")
_CODECS = {".gz": "gzip", ".bz2": "bz2", ".zst": "zstd"}
_DELIMITERS = ",\t;"

# CSV read block size, which is also the maximum supported row length.
CSV_BLOCK_BYTES = 1 << 22

# CSV files larger than this are split across tasks at row boundaries.
CSV_PIECE_BYTES = 1 << 27

# Matches a code that a spreadsheet or DataFrame has coerced to a number.
_NUMBER_PATTERN = r"^[1-9][0-9]*(\.0+)?$"

_FINDING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "state": pa.string(),
        "value": pa.binary(),
        "is_number": pa.bool_(),
        "n_values": pa.int64(),
        "reason": pa.string(),
        "row_groups": pa.list_(pa.int32()),
        "delimiter": pa.string(),
        "offset": pa.int64(),
    }
)


def count_values(
    tree: FileTree, columns: Sequence[str], value_filter: Column, with_csv: bool = False
) -> DataFrame:
    """Count values in ``columns`` (case-insensitive) of every Parquet file and stage the result.

    Parquet is detected by extension or magic bytes. ``with_csv`` also includes files with a CSV or
    TSV extension, optionally compressed. Each result row has a ``path`` and a ``state``:

    - ``counted``: a string ``value``, its ``is_number`` flag and its count in ``n_values``. A value
      may have multiple rows per file. Only rows matching ``value_filter`` are stored.
    - ``searched``: the format is supported, and ``n_values`` is the row count of the file or split.
    - ``unreadable``: the file could not be fully scanned, and ``reason`` holds the error.
    - ``other_format``: the format is unsupported. Empty files and checksum files are not reported.
    """
    wanted = {column.lower() for column in columns}
    scan_partition = partial(
        _search_files,
        opener=tree.opener,
        wanted=wanted,
        with_csv=with_csv,
        piece_rows=ROWS_PER_PIECE,
        piece_bytes=CSV_PIECE_BYTES,
        block_bytes=CSV_BLOCK_BYTES,
    )

    def scan_files(files_df: DataFrame) -> DataFrame:
        results = files_df.mapInArrow(
            scan_partition, from_arrow_schema(_FINDING_SCHEMA)
        )
        results = results.withColumn("value", F.col("value").cast("string"))
        return results.where((F.col("state") != COUNTED) | value_filter)

    is_pending = f"state = '{_PENDING}'"
    first_pass = measure(
        scan_files(spread(tree.files, tree.count, FILES_PER_TASK)), is_pending, stage
    )
    results = first_pass.rows.where(f"NOT {is_pending}")
    if first_pass.matching:
        splits = _plan_remaining_splits(
            tree, first_pass.rows.where(is_pending), first_pass.matching, with_csv
        )
        results = results.unionByName(stage(scan_files(splits)))
    return results.drop("row_groups", "delimiter", "offset")


def _plan_remaining_splits(
    tree: FileTree, pending: DataFrame, n_splits: int, with_csv: bool
) -> DataFrame:
    """Return one file listing row per pending split, partitioned to about one split per task."""

    def distribute_splits(splits_df: DataFrame) -> DataFrame:
        return spread(splits_df.join(tree.files, "path"), n_splits, 1)

    splits = pending.select("path", "row_groups").dropna()
    if with_csv:
        byte_ranges = distribute_splits(
            pending.select("path", "delimiter", "offset").dropna()
        )
        csv_splits = cut_at_rows(
            byte_ranges, tree.opener, CSV_PIECE_BYTES, CSV_BLOCK_BYTES
        )
        splits = splits.unionByName(csv_splits, allowMissingColumns=True)
    return distribute_splits(splits)


def _search_files(
    batches: Iterator[pa.RecordBatch],
    opener: Callable,
    wanted: set[str],
    with_csv: bool,
    piece_rows: int,
    piece_bytes: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Scan the file or split in each input row, emitting pending splits for large files."""
    for file in (row for batch in batches for row in batch.to_pylist()):
        path = file["path"]
        row_groups = file.get("row_groups")
        try:
            with opener(file) as source:
                magic = source.read(len(_PARQUET_MAGIC))
                if magic != _PARQUET_MAGIC and not path.endswith(".parquet"):
                    if (
                        magic
                        and with_csv
                        and (suffix_match := _CSV_NAME_PATTERN.search(path.lower()))
                    ):
                        codec = _CODECS.get(suffix_match[1])
                        yield from _count_csv(
                            opener, file, codec, wanted, piece_bytes, block_bytes
                        )
                    elif magic not in (b"", _CHECKSUM_MAGIC):
                        yield _build_status_batch(path, OTHER_FORMAT)
                    continue
                parquet = pq.ParquetFile(source)
                if row_groups is None:
                    row_groups, *remaining_splits = _pieces(
                        parquet.metadata, piece_rows
                    )
                    yield _build_status_batch(
                        path, SEARCHED, n_values=[parquet.metadata.num_rows]
                    )
                    yield _build_status_batch(
                        path, _PENDING, row_groups=remaining_splits
                    )
                yield from _count_parquet(parquet, row_groups, wanted, path)
        except (pa.ArrowException, csv.Error, OSError, TypeError, ValueError) as error:
            yield _build_status_batch(path, UNREADABLE, reason=[str(error)])


def _pieces(metadata: pq.FileMetaData, piece_rows: int) -> list[list[int]]:
    """Pack consecutive row groups into splits of about ``piece_rows`` rows."""
    splits, row_offset = {0: []}, 0
    for group in range(metadata.num_row_groups):
        splits.setdefault(row_offset // piece_rows, []).append(group)
        row_offset += metadata.row_group(group).num_rows
    return list(splits.values())


def _count_parquet(
    parquet: pq.ParquetFile, row_groups: list[int], wanted: set[str], path: str
) -> Iterator[pa.RecordBatch]:
    """Yield value counts for scalar columns before raising on nested ones, so no counts are lost."""
    fields = [field for field in parquet.schema_arrow if field.name.lower() in wanted]
    scalar_columns = [
        field.name for field in fields if not pa.types.is_nested(field.type)
    ]
    if scalar_columns and row_groups:
        for batch in parquet.iter_batches(
            row_groups=row_groups, columns=scalar_columns, use_threads=False
        ):
            for column in batch.columns:
                values, counts = column.drop_null().value_counts().flatten()
                binary_values, is_number = _to_binary(values)
                flags = pa.repeat(is_number, len(binary_values))
                yield _build_status_batch(
                    path, COUNTED, value=binary_values, is_number=flags, n_values=counts
                )
    for field in fields:
        if pa.types.is_nested(field.type):
            raise TypeError(f"{field.name} holds {field.type}, not single values")


@contextmanager
def _open_text(
    opener: Callable, file: dict, codec: str | None
) -> Iterator[pa.NativeFile]:
    """Open a stream over a file, or over its ``start`` to ``stop`` byte range if specified."""
    with opener(file) as source:
        # Text files have no footer to reveal truncation, so compare against the listed size.
        if source.size() < file["size"]:
            raise OSError("only a part of the file can be read")
        if file.get("stop"):
            yield source.get_stream(file["start"], file["stop"] - file["start"])
        else:
            yield pa.CompressedInputStream(source, codec) if codec else source


def _count_csv(
    opener: Callable,
    file: dict,
    codec: str | None,
    wanted: set[str],
    piece_bytes: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Count CSV values as raw bytes, selecting columns by position as header names may repeat."""
    path = file["path"]
    has_header = not file.get("start")
    with _open_text(opener, file | {"stop": None}, codec) as stream:
        delimiter, names = _parse_header(stream.read(block_bytes), wanted)
    if file["size"] > piece_bytes and not (codec or file.get("stop")):
        offsets = range(0, file["size"], piece_bytes)
        yield _build_status_batch(
            path, _PENDING, offset=offsets, delimiter=[delimiter] * len(offsets)
        )
        return
    column_ids = list(map(str, range(len(names))))
    selected_ids = [
        column_id for column_id, name in zip(column_ids, names) if name in wanted
    ]
    read_options = arrow_csv.ReadOptions(
        column_names=column_ids, block_size=block_bytes, use_threads=False
    )
    parse_options = arrow_csv.ParseOptions(delimiter=delimiter, newlines_in_values=True)
    convert_options = arrow_csv.ConvertOptions(
        include_columns=sorted({*selected_ids, column_ids[-1]}),
        column_types=dict.fromkeys(column_ids, pa.binary()),
    )
    n_rows, last_value = 0, b""
    with _open_text(opener, file, codec) as stream:
        for batch in filter(
            len,
            arrow_csv.open_csv(stream, read_options, parse_options, convert_options),
        ):
            rows = batch[1:] if has_header and not n_rows else batch
            n_rows, last_value = n_rows + len(batch), batch[column_ids[-1]][-1].as_py()
            for column_id in selected_ids:
                values, counts = rows[column_id].value_counts().flatten()
                flags = pc.match_substring_regex(values, _NUMBER_PATTERN)
                yield _build_status_batch(
                    path, COUNTED, value=values, is_number=flags, n_values=counts
                )
    yield _build_status_batch(path, SEARCHED, n_values=[max(n_rows - has_header, 0)])
    # An unclosed quote causes all remaining lines to be parsed as part of the last value.
    if LINE_END.search(last_value):
        with _open_text(opener, file, codec) as stream:
            if scan_quotes(stream, delimiter, block_bytes).ends_quoted:
                raise ValueError("a quote is never closed")


def _parse_header(head: bytes, wanted: set[str]) -> tuple[str, list[str]]:
    """Infer the delimiter and column names, preferring a ``wanted`` match, then the most columns."""
    if b"\0" in head:
        raise ValueError("the file is not text in an encoding that extends ASCII")
    text = head.decode("utf-8-sig", "replace").lower()
    candidates = {}
    for delimiter in _DELIMITERS:
        rows = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        )
        candidates[delimiter] = [name.strip() for name in next(rows, [""])]
    return max(
        candidates.items(),
        key=lambda item: (not wanted.isdisjoint(item[1]), len(item[1])),
    )


def _to_binary(values: pa.Array) -> tuple[pa.Array, bool]:
    """Return the values as binary (not necessarily valid UTF-8) and whether they were numeric."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    dtype = values.type
    is_number = (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_decimal(dtype)
    )
    if is_number or pa.types.is_primitive(dtype):
        values = values.cast(pa.string())
    return values.cast(pa.binary()), is_number


def _build_status_batch(path: str, state: str, **columns: Sequence) -> pa.RecordBatch:
    """Build a result batch for a file from ``columns``, filling the other columns with nulls."""
    n_rows = max(map(len, columns.values()), default=1)
    columns |= {"path": pa.repeat(path, n_rows), "state": pa.repeat(state, n_rows)}
    all_columns = {
        field.name: pa.nulls(n_rows, field.type) for field in _FINDING_SCHEMA
    } | columns
    return pa.record_batch(all_columns, schema=_FINDING_SCHEMA)
