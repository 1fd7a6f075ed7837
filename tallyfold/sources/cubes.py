"""Extract cells, the area hierarchy, axis layouts and source metadata from decoded downloads.

``headers`` is the result of :func:`~tallyfold.sources.pages.extract_download_headers`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.errors import InvalidInput
from tallyfold.functions.dictionaries import build_dictionary, lookup_entry
from tallyfold.functions.json_text import evaluate_once
from tallyfold.runtime.lookups import measure
from tallyfold.sources.pages import DOWNLOAD_KEY

AREA_AXIS = "area"
TIME_AXIS = "time"

# The portal's citation template for derived work. Placeholders: statistic name, table title.
CITATION_FORMAT = "出典：「%s %s」を加工して作成"

METADATA_FIELDS = (
    "dataset_id",
    "stat_name",
    "title",
    "provider",
    "survey_date",
    "citation",
)


def get_axis_ids(headers: DataFrame) -> list[str]:
    """Return the sorted IDs of all axes that have a dictionary in any download."""
    ids = headers.select(F.explode("axes.axis_id").alias("axis_id")).distinct()
    return sorted(row.axis_id for row in ids.collect())


def flatten_cells(
    pages: DataFrame,
    headers: DataFrame,
    axes: Sequence[str] | None = None,
    named: Sequence[str] | None = None,
) -> DataFrame:
    """Explode decoded ``pages`` into one row per cell, with a code, name and level for each axis.

    A code missing from its dictionary keeps its row with a null name and level. If a download has
    no dictionary for an axis, all of that axis's columns are null.

    Dictionaries are joined to pages before the explode, so individual cells are never shuffled.
    They are hashed once per download, so the lookup cost per cell is independent of the area count.

    Args:
        axes: Axes to output as columns. Defaults to all axes in the downloads' dictionaries.
        named: Subset of ``axes`` that also gets name and level columns. Defaults to all.
    """
    axes = get_axis_ids(headers) if axes is None else axes
    named = axes if named is None else named
    if not all(axis.isascii() and axis.isidentifier() for axis in axes):
        raise InvalidInput(f"not every axis id can name a column: {axes}")
    dictionaries = headers.withColumn(
        "by_axis", evaluate_once(_build_axis_lookups(named))
    ).selectExpr(
        *DOWNLOAD_KEY,
        *[f"array_contains(axes.axis_id, '{axis}') AS has_{axis}" for axis in axes],
        *[f"by_axis['{axis}'] AS {axis}_dictionary" for axis in named],
    )
    cells = (
        measure(dictionaries)
        .join_to(pages, DOWNLOAD_KEY, "left", spread_by=["page_id"])
        .selectExpr(
            "page_id", *dictionaries.columns, "posexplode(cells) AS (place, cell)"
        )
        .selectExpr(
            "page_id",
            "place + 1 AS cell_no",
            *DOWNLOAD_KEY,
            *[f"IF(has_{axis}, cell['@{axis}'], NULL) AS {axis}_code" for axis in axes],
            *[f"{_entry(axis)} AS {axis}_entry" for axis in named],
            "cell['@unit'] AS unit",
            "cell['$'] AS value",
        )
    )
    columns = []
    for axis in axes:
        fields = ("name", "level") if axis in named else ()
        columns += [
            f"{axis}_code",
            *[f"{axis}_entry.{field} AS {axis}_{field}" for field in fields],
        ]
    return cells.selectExpr(
        "page_id", "cell_no", *DOWNLOAD_KEY, *columns, "unit", "value"
    )


def extract_area_hierarchy(headers: DataFrame) -> DataFrame:
    """Return each download's areas as ``code, name, level, parent_code``; invalid levels are 0."""
    return (
        headers.select(*DOWNLOAD_KEY, F.inline("axes"))
        .filter(F.col("axis_id") == AREA_AXIS)
        .select(*DOWNLOAD_KEY, F.inline("entries"))
        .withColumn("level", F.expr("nvl(try_cast(level AS TINYINT), 0Y)"))
    )


def find_downloads_without_area_axis(headers: DataFrame) -> DataFrame:
    """Return the keys of downloads that have no area axis and therefore no area hierarchy."""
    return headers.filter(~F.array_contains("axes.axis_id", AREA_AXIS)).select(
        *DOWNLOAD_KEY
    )


def build_axis_signatures(headers: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per download and axis, with the axis name and sorted codes.

    Area and time codes change with every edition, so they are excluded from the signature.
    With ``keep_empty``, a download with no axes produces one row with null axis columns.
    """
    is_category = ~F.col("axis_id").isin(AREA_AXIS, TIME_AXIS)
    axes = F.inline_outer("axes") if keep_empty else F.inline("axes")
    return headers.select(*DOWNLOAD_KEY, axes).select(
        *DOWNLOAD_KEY,
        "axis_id",
        "axis_name",
        F.when(is_category, F.col("entries.code")).alias("codes"),
    )


def extract_source_metadata(headers: DataFrame) -> DataFrame:
    """Return each download's source metadata and citation. Missing fields become empty strings."""

    def build_text_sql(node: str) -> str:
        return f"nvl(from_json(table_info['{node}'], 'map<string, string>')['$'], '')"

    return headers.selectExpr(
        *DOWNLOAD_KEY,
        "nvl(table_info['@id'], '') AS dataset_id",
        f"{build_text_sql('STAT_NAME')} AS stat_name",
        f"{build_text_sql('TITLE')} AS title",
        f"{build_text_sql('GOV_ORG')} AS provider",
        "nvl(table_info['SURVEY_DATE'], '') AS survey_date",
    ).withColumn("citation", F.format_string(CITATION_FORMAT, "stat_name", "title"))


def unpivot_metadata(metadata: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`extract_source_metadata` into ``key`` and ``value`` rows."""
    return metadata.unpivot(list(DOWNLOAD_KEY), list(METADATA_FIELDS), "key", "value")


def _build_axis_lookups(wanted: Sequence[str]) -> Column:
    """Build a map from axis ID to dictionary for the ``wanted`` axes present in a download."""
    ids = ", ".join(f"'{axis}'" for axis in wanted)
    selected_axes = f"filter(axes, axis -> array_contains(array({ids}), axis.axis_id))"
    dictionaries = (
        f"transform({selected_axes}, axis -> {build_dictionary('axis.entries')})"
    )
    return F.expr(f"map_from_arrays({selected_axes}.axis_id, {dictionaries})")


def _entry(axis: str) -> str:
    """Return SQL that looks up a cell's code in the dictionary for ``axis``."""
    return lookup_entry(f"{axis}_dictionary", f"cell['@{axis}']")
