"""Map each edition's source axes and codes to the conformed fact codes.

The mapping is data-driven: each edition is defined by its rows in the code map. An entry can set a
cell's sex, nationality or class, or flag it as a count of household members. An entry that sets
nothing selects that slice of an axis the facts do not have. All editions share one query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.census.geography import NATION_CODE, NATION_LEVEL, NATION_NAME
from tallyfold.errors import InvalidInput
from tallyfold.facts import FactSpec, min_area_attributes
from tallyfold.functions.areas import is_current, is_nation
from tallyfold.functions.cells import is_observed_period, parse_count, period_year
from tallyfold.runtime.partitions import repartition_by_keys

# Axes that have a column in the decoded cells. Response pages may contain additional axes.
CATEGORY_AXES = ("tab", "cat01", "cat02", "cat03", "cat04", "cat05")

CONFORMED_SPEC = FactSpec(
    categories=("sex_code", "nationality_code", "class_code"),
    measures=("amount", "members"),
    scope=("table_id",),
)

# Co-locate an area's classes so they compress well in the shuffle. National cells occur in every
# batch, so they are also partitioned by class (``lone_class``) to avoid skew.
_PARTITION_KEYS = (
    "area_code",
    "table_id",
    "year",
    "sex_code",
    "nationality_code",
    "lone_class",
)


def conform(
    cells: DataFrame,
    source_tables: DataFrame,
    code_maps: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Aggregate decoded cells to one row per table, area, conformed codes and year.

    Cells with an unmapped code (subtotals, rates, cross-classifications) and imputed variants are
    dropped before the shuffle. Deduplication and aggregation across batches share one sort and one
    shuffle into ``partitions`` partitions. ``amount`` and ``members`` are returned as separate
    columns; keys with only a member count are dropped.

    The axes come from the code map. Raises ``InvalidInput`` if a table is mapped on an axis for
    which its cells have no ``<axis>_code`` column.
    """
    axes = _get_available_axes(cells, code_maps)
    source_cells = cells.join(
        source_tables.select("table_id", "has_area_axis"), "table_id"
    )
    valid_cells = source_cells.filter("area_code IS NOT NULL OR NOT has_area_axis")
    # Observed periods have one time code per year, so the year can replace the time code.
    keyed = _select_mapped_cells(valid_cells, code_maps, axes).select(
        *[
            name
            for name in valid_cells.columns
            if name not in ("area_code", "time_code")
        ],
        F.expr(f"IF(has_area_axis, area_code, '{NATION_CODE}') AS area_code"),
        F.expr("IF(has_area_axis, NULL, area_code) AS ignored_area"),
        *CONFORMED_SPEC.categories,
        period_year().alias("year"),
        "is_members",
    )
    keyed = keyed.withColumn("lone_class", F.when(is_nation(), F.col("class_code")))
    key_cols = [*_PARTITION_KEYS, "class_code"]
    other_cols = [name for name in keyed.columns if name not in key_cols]
    # This sort order makes duplicates adjacent and also serves the aggregation. Lead with a numeric
    # key, which compares much faster than strings. Its upper 32 bits keep an area's rows together.
    sort_key = F.shiftleft(
        F.hash("area_code", "table_id").cast("bigint"), 32
    ).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("year", *CONFORMED_SPEC.categories), 32)
    )
    # Partition the window by every column so the sort needs no second representation of the row.
    dedup_window = Window.partitionBy("place", *key_cols, *other_cols).orderBy("place")
    deduplicated = (
        repartition_by_keys(keyed, _PARTITION_KEYS, partitions)
        .withColumn("place", sort_key)
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter("copy_no = 1")
        .select(
            "place",
            *key_cols,
            F.expr(f"IF(has_area_axis, area_name, '{NATION_NAME}') AS area_name"),
            F.expr(
                f"IF(has_area_axis, try_cast(area_level AS TINYINT), {NATION_LEVEL}Y) AS area_level"
            ),
            "is_members",
            parse_count().alias("figure"),
        )
    )
    return (
        deduplicated.groupBy("place", *key_cols)
        .agg(
            *min_area_attributes(),
            F.expr("sum(figure) FILTER (WHERE NOT is_members) AS amount"),
            F.expr("sum(figure) FILTER (WHERE is_members) AS members"),
            F.expr("bool_and(is_members) AS only_members"),
        )
        .filter("NOT only_members")
        .select(*CONFORMED_SPEC.columns, is_current().alias("is_current"))
    )


def get_mapped_axes(code_maps: DataFrame) -> dict[str, list[str]]:
    """Return each axis in the code maps with the IDs of the tables mapped on it."""
    tables_by_axis: dict[str, set[str]] = {}
    for axis, table_id in code_maps.select("axis_id", "table_id").dropna().collect():
        tables_by_axis.setdefault(axis, set()).add(table_id)
    return {axis: sorted(tables_by_axis[axis]) for axis in sorted(tables_by_axis)}


def _get_available_axes(cells: DataFrame, code_maps: DataFrame) -> list[str]:
    available_axes = []
    for axis, table_ids in get_mapped_axes(code_maps).items():
        if f"{axis}_code" in cells.columns:
            available_axes.append(axis)
        elif cell := cells.filter(F.col("table_id").isin(table_ids)).first():
            raise InvalidInput(
                f"table {cell.table_id} is mapped on {axis}, which its cells lack"
            )
    return available_axes or [CATEGORY_AXES[0]]


def _build_axis_columns(code_maps: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return one row per table, with ``<axis>_axis`` set to the axis ID if the table maps it."""
    return code_maps.groupBy("table_id").agg(
        *[
            F.expr(f"IF(bool_or(axis_id = '{axis}'), '{axis}', NULL) {axis}_axis")
            for axis in axes
        ]
    )


def _select_mapped_cells(
    cells: DataFrame, code_maps: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Keep cells that match the code map on every axis their table maps, adding conformed fields.

    Every axis joins the same unfiltered code map, so Spark builds its hash table only once.
    """
    mapped_fields = (*CONFORMED_SPEC.categories, "is_members")
    joined = cells.filter(is_observed_period()).join(
        _build_axis_columns(code_maps, axes), "table_id"
    )
    for axis in axes:
        axis_map = code_maps.selectExpr(
            "table_id",
            f"axis_id AS {axis}_axis",
            f"source_code AS {axis}_code",
            *[f"{field} AS {axis}_{field}" for field in mapped_fields],
        )
        joined = joined.join(
            axis_map, ["table_id", f"{axis}_axis", f"{axis}_code"], "left"
        )

    def format_axis_cols(field: str) -> str:
        return ", ".join(f"{axis}_{field}" for axis in axes)

    match_conditions = [
        f"({axis}_axis IS NULL OR {axis}_is_members IS NOT NULL)" for axis in axes
    ]
    return joined.filter(" AND ".join(match_conditions)).selectExpr(
        *cells.columns,
        *[
            f"coalesce({format_axis_cols(code)}, '0') AS {code}"
            for code in CONFORMED_SPEC.categories
        ],
        f"greatest({format_axis_cols('is_members')}, false) AS is_members",
    )
