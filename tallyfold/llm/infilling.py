"""Fill-in-the-middle (FIM): move the middle of a text to its end to train a model on infilling.

Each text is rearranged in place in one byte array. Sentinels are inserted before the prefix, middle
and suffix, then a three-reversal rotation moves the suffix forward. The inverse rotation restores
the text and needs only the output and its form.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm.columns import unique_column_name

# Output forms: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Scans and reversals work in chunks of this size, so their memory use is independent of text size.
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates and sentinel tokens for the FIM transform.

    Attributes:
        sentinels: Tokens inserted before the prefix, middle and suffix. They must not overlap each
            other or themselves, or adjacent text could complete one at the wrong offset.
        percent: Percentage of texts to transform.
        spm_percent: Percentage of transformed texts that use suffix-prefix-middle order.
    """

    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1

    def __post_init__(self) -> None:
        has_substring = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            b.startswith(a[n:]) for a, b in pairs for n in range(1, len(a))
        )
        if len(self.sentinels) != 3 or has_substring or has_overlap:
            raise InvalidInput(f"three sentinels must not overlap: {self.sentinels}")
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise InvalidInput("percentages must lie between 0 and 100")

    @property
    def marks(self) -> tuple[bytes, ...]:
        """The sentinels encoded as UTF-8."""
        return tuple(sentinel.encode() for sentinel in self.sentinels)


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transform to ``text``, and add ``form``, ``prefix_chars`` and ``middle_chars``.

    The two split points can fall on any code point. They and the form are derived from the SHA-256
    of ``<seed>:<doc_id>``, so reruns are deterministic and a new seed gives a new epoch.
    No shuffle is required.

    A text that is null, empty or already contains a sentinel is left unchanged, with form ``plain``
    and null lengths. Long texts are not truncated, and equal split points give an empty middle.
    Rows with the same id get the same random values; a null id is treated as an empty string.
    Existing output columns are overwritten and all others pass through. Empty input gives no rows.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    marks, text = config.marks, F.col("text")

    @F.arrow_udf("binary")
    def rearrange_udf(
        texts: pa.Array, forms: pa.Array, prefix_chars: pa.Array, middle_chars: pa.Array
    ) -> pa.Array:
        rows = zip(
            texts, forms.to_pylist(), prefix_chars.to_pylist(), middle_chars.to_pylist()
        )
        return pa.array(
            (rearrange(data.as_py(), *args, marks) for data, *args in rows), texts.type
        )

    digest_col = unique_column_name(docs, "digest")
    num_positions_col = unique_column_name(docs, "places")
    hash_key = F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string"))
    random_values = [
        F.conv(F.substring(digest_col, 8 * n + 1, 8), 16, 10).cast("long")
        for n in range(4)
    ]
    split_a, split_b = (value % F.col(num_positions_col) for value in random_values[:2])
    should_transform = (text != "") & (random_values[2] % 100 < config.percent)
    for sentinel in config.sentinels:
        should_transform &= ~text.contains(sentinel)
    fim_form = F.when(random_values[3] % 100 < config.spm_percent, SPM).otherwise(PSM)
    is_transformed = F.col("form") != PLAIN
    output = rearrange_udf(text.cast("binary"), "form", "prefix_chars", "middle_chars")
    return (
        docs.withColumns(
            {
                digest_col: F.sha2(hash_key, 256),
                num_positions_col: F.length(text).cast("long") + 1,
            }
        )
        .withColumn("form", F.when(should_transform, fim_form).otherwise(PLAIN))
        .withColumn("prefix_chars", F.when(is_transformed, F.least(split_a, split_b)))
        .withColumn("middle_chars", F.when(is_transformed, F.abs(split_a - split_b)))
        .withColumn("text", output.cast("string"))
        .drop(digest_col, num_positions_col)
    )


def restore_texts(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Invert :func:`fill_in_middle`, using only the ``text`` and ``form`` columns.

    A text becomes null if it is not a valid output for its form, or if the form is null or unknown.
    All rows and all other columns are preserved.
    """
    require_columns(docs, ["text", "form"], "the rearranged documents")
    marks = config.marks

    @F.arrow_udf("binary")
    def restore_udf(texts: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(texts, forms.to_pylist())
        return pa.array(
            (restore(data.as_py(), form, marks) for data, form in rows), texts.type
        )

    return docs.withColumn(
        "text", restore_udf(F.col("text").cast("binary"), "form").cast("string")
    )


def rearrange(
    text: bytes | None,
    form: str,
    prefix_chars: int,
    middle_chars: int,
    marks: tuple[bytes, ...],
) -> bytes | None:
    """Rearrange one UTF-8 text into the given form, with ``marks`` as the sentinels."""
    if form == PLAIN:
        return text
    buffer = bytearray(text)
    middle_start = _advance_code_points(buffer, 0, prefix_chars)
    suffix_start = _advance_code_points(buffer, middle_start, middle_chars)
    for offset, sentinel in zip((suffix_start, middle_start, 0), reversed(marks)):
        buffer[offset:offset] = sentinel
    middle_start += len(marks[0])
    suffix_start += len(marks[0]) + len(marks[1])
    rotate(buffer, middle_start if form == PSM else 0, suffix_start)
    return bytes(buffer)


def restore(
    output: bytes | None, form: str | None, marks: tuple[bytes, ...]
) -> bytes | None:
    """Invert :func:`rearrange`, or return None if ``output`` is not valid for ``form``."""
    if form == PLAIN or output is None:
        return output
    buffer = bytearray(output)
    prefix, middle, suffix = map(buffer.find, marks)
    in_order = {PSM: 0 == prefix < suffix < middle, SPM: 0 == suffix < prefix < middle}
    if not in_order.get(form) or any(buffer.count(sentinel) > 1 for sentinel in marks):
        return None
    rotate(buffer, suffix, middle if form == PSM else prefix)
    for sentinel in reversed(marks):
        offset = buffer.find(sentinel)
        del buffer[offset : offset + len(sentinel)]
    return bytes(buffer)


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, stop: int) -> None:
    while step := min(_CHUNK_BYTES, (stop - start) // 2):
        head = slice(start, start + step)
        tail = slice(stop - step, stop)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, stop = start + step, stop - step


def _advance_code_points(buffer: bytearray, start: int, num_chars: int) -> int:
    """Return the byte offset ``num_chars`` code points after ``start``."""
    for offset in range(start, len(buffer), _CHUNK_BYTES):
        chunk = np.frombuffer(buffer[offset : offset + _CHUNK_BYTES], np.uint8)
        char_starts = np.flatnonzero(chunk & 0xC0 != 0x80)
        if num_chars < len(char_starts):
            return offset + int(char_starts[num_chars])
        num_chars -= len(char_starts)
    return len(buffer)
