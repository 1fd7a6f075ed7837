"""Tests that per-task memory and shuffle size stay small. All rows are synthetic test data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyfold.facts import FactSpec
from tallyfold.operators import sanity
from tallyfold.operators.conform import conform
from tallyfold.operators.fold import fold
from tallyfold.operators.leaves import mark_leaves
from tallyfold.plans.release.ordered import ordered_series_publish
from tallyfold.plans.series.build import build_series, get_dataset_root
from tallyfold.plans.series.deliveries import TableSource
from tallyfold.runtime import partitions
from tallyfold.runtime.lookups import measure
from tallyfold.sinks.publish import copy_dataset, open_dataset, write_dataset
from tallyfold.sources.catalog import Attribution, read_catalog
from tallyfold.sources.release_folder import ReleasePolicy, find_forbidden_codes
from tallyfold.sources.tables import TableReader
from tests.support import multiset, get_physical_plan, collect_rows, write_census
from tests.test_leaks import put
from tests.test_plans import find_plan_nodes

TOWNS = [f"01{n}" for n in range(201, 261)]
ATTRIBUTION = Attribution("T", "Made-up table", "Made-up office", "Made-up citation")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


def cell(**overrides):
    defaults = {
        "table_id": "T",
        "batch_id": 1,
        "cat01_code": "all",
        "area_code": "01201",
    }
    return (
        defaults
        | {"area_level": "4", "time_code": "2020000000", "value": "1"}
        | overrides
    )


def write_edition(folder, family, tier, cells):
    table = {"table_id": "T", "family": family, "tier": tier, "survey_year": 2020}
    table |= {"data_status": "confirmed", "series_order": 1, "has_area_axis": True}
    table |= {
        "derive_unknown": False,
        "title": "t",
        "provider": "p",
        "citation": "Made up",
    }
    return write_census(
        folder,
        source_tables=[table],
        code_maps=[("T", "cat01", "all", None, None, "0", False)],
        area_nodes=[("T", town, "town", 4, "01000") for town in TOWNS],
        cube_cells=cells,
    )


def conformed(spark, data_dir):
    reader = TableReader(spark, data_dir)
    return TableSource(reader, read_catalog(reader.read("source_tables"))).conformed()


def get_max_task_size(df):
    sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes.collect())


def get_pre_shuffle_plan(df):
    tree = get_physical_plan(df).partition("\n\n")[0]
    return tree[tree.index("Exchange") :]


def test_find_duplicate_cells_uses_one_shuffle_and_no_expand(frame, as_if_large):
    cells = frame(
        "cube_cells",
        *[cell(area_code=None, value=value) for value in ("1", None, "2", "1", None)],
        cell(area_code=None, time_code="2020000010"),
        *[cell(value=None, time_code=None)] * 2,
        cell(batch_id=2),
    )
    duplicates_df = sanity.find_duplicate_cells(cells, ["batch_id", "area_code"])
    plan = get_physical_plan(duplicates_df)
    assert len(find_plan_nodes(plan, "Exchange")) == 1 and not find_plan_nodes(
        plan, "Expand"
    )
    assert collect_rows(duplicates_df) == multiset(
        (1, None, 6, 2, 2), (1, "01201", 2, 0, 0)
    )


def test_conform_shuffles_and_sorts_cells_once(frame):
    catalog = frame("source_tables", {"table_id": "T", "has_area_axis": False})
    code_maps = frame("code_maps", ("T", "cat01", "all", None, None, "0", False))
    variants = [
        cell(area_code=None),
        cell(unit="people"),
        cell(batch_id=2),
        cell(value="01"),
    ]
    cells = frame("cube_cells", cell(), *variants, cell(), *variants)
    conformed_df = conform(cells, F.broadcast(catalog), F.broadcast(code_maps))
    plan = get_physical_plan(conformed_df)
    assert (
        len(
            [
                shuffle
                for shuffle in find_plan_nodes(plan, "Exchange")
                if "area_code" in shuffle
            ]
        )
        == 1
    )
    assert (
        len([sort for sort in find_plan_nodes(plan, "Sort") if "area_code" in sort])
        == 1
    )
    assert collect_rows(conformed_df, "area_code", "amount") == multiset(("00000", 5))


def test_conform_sorts_once_without_buffering_duplicates(frame):
    catalog = frame("source_tables", {"table_id": "T", "has_area_axis": True})
    code_maps = frame("code_maps", ("T", "cat01", "all", None, None, "0", False))
    cells = frame(
        "cube_cells", *[cell(), cell(unit=""), cell(value=None), cell(batch_id=2)] * 50
    )
    conformed_df = conform(cells, F.broadcast(catalog), F.broadcast(code_maps))
    plan = get_physical_plan(conformed_df)

    def get_input_columns(operator):
        (node,) = [
            node for node in find_plan_nodes(plan, operator) if "area_code" in node
        ]
        return set(re.findall(r"(\w+)#", re.search("Input .*", node)[0]))

    assert get_input_columns("Sort") == get_input_columns("Exchange") | {"place"}
    assert find_plan_nodes(plan, "WindowGroupLimit")
    assert collect_rows(conformed_df, "area_code", "amount") == multiset(("01201", 3))


def test_mark_leaves_avoids_shuffle_with_many_tables(frame, settings):
    settings({"spark.sql.adaptive.autoBroadcastJoinThreshold": "16k"})
    schema = "table_id string, area_code string"
    keys = [(f"T{n}", town) for n in range(70) for town in TOWNS]
    leaves = set(keys[::7] + keys[::3])
    unmatched_keys = [("unlisted", "01201"), ("T0", None), (None, "01201")]
    marked_df = mark_leaves(
        frame(schema, *keys, *unmatched_keys), frame(schema, *leaves, ("T0", None))
    )
    assert not find_plan_nodes(get_physical_plan(marked_df), "Exchange")
    assert collect_rows(marked_df) == multiset(
        *[(*key, key in leaves) for key in keys + unmatched_keys]
    )
    assert (
        not mark_leaves(frame(schema, *keys), frame(schema)).filter("is_leaf").count()
    )


def test_large_fold_shuffles_facts_once_for_sums_and_names(frame, as_if_large):
    schema = "family string, area_code string, area_name string, area_level tinyint, year smallint"
    fact_rows = [
        ("f", town, f"town {town}", 4, year, 1)
        for town in TOWNS
        for year in (2015, 2020)
    ]
    facts = frame(
        f"{schema}, amount bigint", *fact_rows, ("f", None, "nowhere", 4, 2020, None)
    )
    code_mapping = frame(
        "code string, base_code string", ("01201", "01202"), ("01203", "01999")
    )
    fold_args = facts, measure(code_mapping), FactSpec((), ("amount",)), 2020
    folded_df = fold(*fold_args, partitions=7)
    assert not [
        shuffle
        for shuffle in find_plan_nodes(get_physical_plan(folded_df), "Exchange")
        if "sum#" in shuffle
    ]
    assert folded_df.rdd.getNumPartitions() == 7
    assert collect_rows(folded_df) == collect_rows(fold(*fold_args))


def test_series_sort_has_bounded_task_size(spark, tmp_path, small_tasks):
    name = "daynight_municipal_series"
    out_dir = str(tmp_path / "out")
    cells = [cell(area_code=town) for town in TOWNS]
    build_series(
        spark,
        write_edition(tmp_path / "in", "daynight", "municipal", cells),
        [name],
        out_dir,
    )
    sizes = [
        part.n_rows
        for part in open_dataset(spark, get_dataset_root(out_dir, name)).parts
    ]
    assert sum(sizes) == len(TOWNS) and max(sizes) <= 20


def test_release_copy_has_bounded_task_size(frame, tmp_path, small_tasks):
    df = frame("area_code string, year smallint", *[(town, 2020) for town in TOWNS])
    copy = copy_dataset(
        write_dataset(df, str(tmp_path / "draft"), ATTRIBUTION), str(tmp_path / "copy")
    )
    assert max(part.n_rows for part in copy.parts) <= 20
    assert collect_rows(copy.rows()) == collect_rows(df)


def test_single_file_edition_is_conformed_in_multiple_tasks(
    spark, tmp_path, small_tasks
):
    cells = [cell(area_code=town) for town in TOWNS] * 2
    conformed_df = conformed(
        spark, write_edition(tmp_path, "age3class", "municipal", cells)
    )
    assert get_max_task_size(conformed_df) <= 20
    assert collect_rows(conformed_df, "area_code", "amount") == multiset(
        *[(town, 1) for town in TOWNS]
    )


def test_area_spanning_all_batches_is_distributed_across_tasks(
    spark, tmp_path, small_tasks
):
    years = range(1920, 2025, 5)
    cells = [
        cell(area_code="00000", batch_id=batch, time_code=f"{year}000000")
        for batch in range(5)
        for year in years
    ]
    conformed_df = conformed(spark, write_edition(tmp_path, "age5year", "long", cells))
    assert get_max_task_size(conformed_df) <= 7
    assert collect_rows(conformed_df, "year", "amount") == multiset(
        *[(year, 5) for year in years]
    )


def test_national_rows_are_distributed_across_tasks_by_class(frame):
    class_codes = [str(code) for code in range(100, 140)]
    catalog = frame("source_tables", {"table_id": "T", "has_area_axis": True})
    code_map_rows = [
        ("T", "cat01", code, None, None, code, False) for code in class_codes
    ]
    cells = [
        cell(area_code="00000", batch_id=batch, cat01_code=code)
        for batch in range(5)
        for code in class_codes
    ]
    lookups = F.broadcast(catalog), F.broadcast(frame("code_maps", *code_map_rows))
    conformed_df = conform(frame("cube_cells", *cells, *cells), *lookups, partitions=20)
    assert get_max_task_size(conformed_df) <= 8
    assert collect_rows(conformed_df, "class_code", "amount") == multiset(
        *[(code, 5) for code in class_codes]
    )


def test_provenance_avoids_map_side_aggregation(frame, small_tasks):
    schema = "area_code string, class_code string, batch_id bigint, data_status string"
    fact_rows = [(town, "0", 1, "confirmed") for town in TOWNS]
    facts = frame(
        schema, *fact_rows, ("01201", "0", 2, "preliminary"), ("01201", "1", 2, None)
    )
    provenance_df = sanity.provenance_by_cell(facts, ["area_code", "class_code"])
    assert "Aggregate" not in get_pre_shuffle_plan(provenance_df)
    assert get_max_task_size(provenance_df) <= 20
    expected_violations = multiset(
        ("01201", "0", 2, 0, True), ("01201", "1", 1, 1, False)
    )
    assert (
        collect_rows(provenance_df.filter("mixed OR bad_rows > 0"))
        == expected_violations
    )


def test_large_ordered_series_is_read_back_without_sort_merge_join(
    spark, tmp_path, small_tasks
):
    fact_rows = [
        (town, "town", 4, 1, "population", "0", "0", "0", 2020, 1) for town in TOWNS
    ]
    series_df = ordered_series_publish(
        spark, write_census(tmp_path, person_facts=fact_rows)
    )
    assert not find_plan_nodes(get_physical_plan(series_df), "SortMergeJoin")
    expected_rows = multiset(*[(town, n, n) for n, town in enumerate(TOWNS, 1)])
    assert collect_rows(series_df, "area_code", "row_no", "csv_row_no") == expected_rows
    assert max(collect_rows(series_df, "file_no").values()) <= 20


def test_forbidden_code_sort_has_bounded_task_size(spark, tmp_path, small_tasks):
    put(tmp_path, "b/0.parquet", "area_code string", *[(town,) for town in TOWNS])
    put(tmp_path, "a/0.parquet", "area_code int", *[(int(town),) for town in TOWNS[:5]])
    check_result = find_forbidden_codes(spark, str(tmp_path), ReleasePolicy())
    for df in (check_result.rows, check_result.blocking["leaks"]):
        assert "Sort" not in get_pre_shuffle_plan(df)
        assert get_max_task_size(df) <= 20
    first_dataset_by_town = {town: "a" if town in TOWNS[:5] else "b" for town in TOWNS}
    assert collect_rows(check_result.rows) == multiset(*first_dataset_by_town.items())
    expected_paths = [
        (town, f"file:{tmp_path}/{name}/0.parquet")
        for town, name in first_dataset_by_town.items()
    ]
    assert collect_rows(check_result.blocking["leaks"]) == multiset(*expected_paths)
