"""Parse merger events from the free text of boundary-change notices.

A notice has one change per line and names each area as ``name(code)``. Lines with an ambiguous
successor produce no event: a missing event is detected later as an orphaned area, while an
incorrect one would go unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import require_columns
from tallyfold.functions.cells import period_year

NOTICE_COLUMNS = ("effective_date", "reason")

# Event kinds: designation as a major city, absorption, merger into a new area, renaming.
DESIGNATION = "政令指定都市"
ABSORPTION = "編入"
NEW_MERGER = "新設合併"
RENAMING = "改称"
EVENT_KINDS = (DESIGNATION, ABSORPTION, NEW_MERGER, RENAMING)

# Keywords for mergers, newly founded areas, changes that do not move a whole municipality (new or
# redrawn wards, districts, splits), and changes that give one municipality a new code.
MERGER_KEYWORD = "合併"
FOUNDING_KEYWORD = "新設"
IGNORED_KEYWORDS = ("区の新設", "区の再編", "郡の", "分割", "分離")
RENAMING_KEYWORDS = ("名称変更", "市制施行", "町制施行", "区域変更")

# A code is enclosed in ASCII parentheses. A name is a whole token without whitespace or punctuation.
CODE_PATTERN = r"\(([0-9][0-9A-Za-z]{4})\)"
NAME_CHAR_PATTERN = r"[^\p{IsWhite_Space}、,，()（）]"
NAME_PATTERN = rf"(?<!{NAME_CHAR_PATTERN})({NAME_CHAR_PATTERN}+)"
FOUNDED_PATTERN = "を新設"


def find_undated_notices(notices: DataFrame) -> DataFrame:
    """Return the notices whose date does not start with a year. These produce no events."""
    require_columns(notices, NOTICE_COLUMNS, "the notice list")
    return notices.filter(period_year("effective_date").isNull())


def explode_notice_lines(notices: DataFrame) -> DataFrame:
    """Explode dated notices into one row per line, with ``year``, ``line`` and its ``codes``.

    A notice is repeated for every affected area, so notices are deduplicated before splitting.
    """
    require_columns(notices, NOTICE_COLUMNS, "the notice list")
    return (
        notices.select(period_year("effective_date").alias("year"), "reason")
        .dropna()
        .distinct()
        .select("year", F.explode(F.split("reason", r"\R")).alias("line"))
        .withColumn("codes", F.regexp_extract_all("line", F.lit(CODE_PATTERN)))
    )


def parse_notices(notices: DataFrame) -> DataFrame:
    """The distinct events in the notices: ``old_code, successor_code, year, kind``."""
    kind, codes = F.col("kind"), F.col("codes")
    successor = (
        F.when(kind == DESIGNATION, F.get(codes, 1))
        .when(kind == NEW_MERGER, _extract_founded_code())
        .when(kind.isNotNull(), F.try_element_at(codes, F.lit(-1)))
    )
    first_code = F.slice(codes, 1, 1)
    # A designation is an event even if the city keeps its code.
    old_codes = F.when(kind == DESIGNATION, first_code).otherwise(
        F.array_remove(
            F.when(kind == RENAMING, first_code).otherwise(codes),
            F.col("successor_code"),
        )
    )
    return (
        explode_notice_lines(notices)
        .withColumn("kind", _classify_event_kind())
        .withColumn("successor_code", successor)
        .select(
            F.explode(old_codes).alias("old_code"), "successor_code", "year", "kind"
        )
        .distinct()
    )


def _line_contains_any(*keywords: str) -> Column:
    return F.col("line").rlike("|".join(keywords))


def _classify_event_kind() -> Column:
    """Classify a line by the first matching keyword rule; null if it describes no code change."""
    is_ignored = _line_contains_any(*IGNORED_KEYWORDS) & ~_line_contains_any(
        ABSORPTION, MERGER_KEYWORD
    )
    return (
        F.when((F.size("codes") < 2) | is_ignored, None)
        .when(_line_contains_any(DESIGNATION), DESIGNATION)
        .when(_line_contains_any(ABSORPTION), ABSORPTION)
        .when(
            _line_contains_any(MERGER_KEYWORD) & _line_contains_any(FOUNDING_KEYWORD),
            NEW_MERGER,
        )
        .when(_line_contains_any(*RENAMING_KEYWORDS), RENAMING)
    )


def _extract_founded_code() -> Column:
    """Extract the newly founded area's code, falling back to the line's last code for its name."""

    def extract_reversed(pattern: str, group: int) -> Column:
        return F.reverse(F.regexp_extract_all("line", F.lit(pattern), group))

    explicit_code = F.nullif(
        F.regexp_extract("line", CODE_PATTERN + FOUNDED_PATTERN, 1), F.lit("")
    )
    name = F.get(extract_reversed(NAME_PATTERN + FOUNDED_PATTERN, 1), 0)
    pos = F.array_position(extract_reversed(NAME_PATTERN + CODE_PATTERN, 1), name).cast(
        "int"
    )
    return F.coalesce(
        explicit_code, F.get(extract_reversed(NAME_PATTERN + CODE_PATTERN, 2), pos - 1)
    )
