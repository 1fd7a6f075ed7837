"""Publish datasets as Parquet and CSV with mandatory source attribution."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.errors import CheckFailed, InvalidInput, require_choice
from tallyfold.gates import ValidationResult
from tallyfold.runtime import files
from tallyfold.runtime.concurrency import run_concurrently
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.partitions import estimate_num_partitions
from tallyfold.sinks import area_order
from tallyfold.sinks.citations import read_attribution, write_with_attribution
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.catalog import Attribution, has_citation
from tallyfold.sources.csv_files import CSV_DIALECT, has_line_break, read_options

FORMATS = ("parquet", "csv")
SIDECAR_FILE = "metadata.json"


@dataclass(frozen=True)
class Dataset:
    """A dataset stored as one subfolder per format plus a JSON metadata sidecar.

    Attributes:
        line_breaks: Whether any value contains a line break. If not, the CSV files are splittable.
        parts: The area code range of each part file, or None if missing from the sidecar.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    line_breaks: bool = True
    parts: Sequence[area_order.PartStats] | None = None

    def rows(self, output_format: str = "parquet") -> DataFrame:
        """Read the dataset from the given format."""
        return read_rows([self], output_format)

    def areas(self, codes: Sequence[str], output_format: str = "parquet") -> DataFrame:
        """Read the rows for the given area codes, pruning files by their area code range."""
        area_filter = F.col("area_code").isin(list(codes))
        if self.parts is None:
            return self.rows(output_format).filter(area_filter)
        names = [part.name for part in self.parts if any(map(part.may_hold, codes))]
        folder = files.escape_glob(f"{self.folder}/{output_format}")
        patterns = [f"{folder}/{{{','.join(names)}}}-*"] if names else []
        return _scan_datasets([self], patterns, output_format).filter(area_filter)

    def citation(self, output_format: str = "parquet") -> str:
        """Return the citation stored for the given format, or an empty string if missing."""
        require_choice(output_format, FORMATS, "format")
        if output_format == "csv":
            return _read_sidecar(self.spark, self.folder).get("citation", "")
        attribution = read_attribution(self.spark, f"{self.folder}/parquet")
        return attribution.citation if attribution else ""


def read_rows(datasets: Sequence[Dataset], output_format: str = "parquet") -> DataFrame:
    """Read datasets that share a schema in a single scan."""
    folders = [f"{dataset.folder}/{output_format}" for dataset in datasets]
    return _scan_datasets(datasets, folders, output_format)


def write_dataset(
    rows: DataFrame,
    folder: str,
    attribution: Attribution,
    *,
    with_csv: bool = True,
    attributes: Mapping[str, object] | None = None,
    credits: DataFrame | None = None,
    n_files: int | None = None,
) -> Dataset:
    """Write ``rows`` to a new folder, globally sorted by area, year and codes.

    Both formats are written from a single sort, so they share row order and file boundaries.
    The sidecar records each file's area code range, read back from the written Parquet.
    Overlapping ranges raise ``CheckFailed`` before the sidecar is written.

    Args:
        attributes: Extra entries for the sidecar.
        credits: A table of source descriptions to store alongside the dataset.
        n_files: Target number of files per format. By default, derived from the data size.
    """
    sorted_data = measure(area_order.sort_by_area(rows, n_files), has_line_break(rows))
    dataset = Dataset(rows.sparkSession, folder, rows.schema, sorted_data.matching > 0)

    def write_parquet() -> list[area_order.PartStats]:
        write_with_attribution(
            sorted_data.rows,
            f"{folder}/parquet",
            attribution,
            **area_order.FILE_PER_PARTITION_OPTIONS,
        )
        return area_order.list_parts(dataset.rows())

    write_jobs = [write_parquet]
    if with_csv:
        writer = sorted_data.rows.write.options(
            **CSV_DIALECT, **area_order.FILE_PER_PARTITION_OPTIONS
        )
        write_jobs.append(partial(writer.csv, f"{folder}/csv"))
    if credits is not None:
        write_jobs.append(partial(credits.write.parquet, f"{folder}/credits"))
    parts = run_concurrently(dataset.spark, write_jobs)[0]
    if not area_order.are_disjoint(parts):
        raise CheckFailed(f"the files in {folder} do not hold the areas in their order")
    sidecar = {
        **asdict(attribution),
        **(attributes or {}),
        "line_breaks": dataset.line_breaks,
        "schema": rows.schema.jsonValue(),
        "parts": [part._asdict() for part in parts],
    }
    sidecar_json = json.dumps(sidecar, ensure_ascii=False, indent=2)
    files.write_text(dataset.spark, f"{folder}/{SIDECAR_FILE}", sidecar_json)
    return replace(dataset, parts=parts)


def publish(
    result: ValidationResult,
    root: str,
    attribution: Attribution,
    *,
    attributes: Mapping[str, object] | None = None,
    credits: DataFrame | None = None,
    n_files: int | None = None,
    tag: str = "run",
) -> ValidationResult:
    """Publish a new version of the dataset at ``root`` using write-audit-publish.

    A missing citation in either format raises ``CheckFailed``. A result with validation errors is
    written for inspection but not committed. In both cases, readers still see the previous version.

    Returns:
        The validation result, with its rows now backed by the written Parquet files.
    """
    versions = VersionedFolder(result.rows.sparkSession, root)
    version = versions.begin(tag=tag)
    options = {"attributes": attributes, "credits": credits, "n_files": n_files}
    dataset = write_dataset(result.rows, version.path, attribution, **options)
    _require_citations(dataset)
    written_result = replace(result, rows=dataset.rows())
    if not written_result.errors:
        versions.commit(version)
    return written_result


def copy_dataset(dataset: Dataset, folder: str) -> Dataset:
    """Rewrite a dataset with its metadata and credits to a new folder, and validate the copy."""
    spark = dataset.spark
    credits_path = f"{dataset.folder}/credits"
    sidecar = _read_sidecar(spark, dataset.folder)
    copy = write_dataset(
        dataset.rows(),
        folder,
        Attribution(*(sidecar[field.name] for field in fields(Attribution))),
        attributes=sidecar,
        credits=(
            spark.read.parquet(credits_path)
            if files.exists(spark, credits_path)
            else None
        ),
        n_files=estimate_num_partitions(dataset.rows()),
    )
    _require_citations(copy)
    return copy


def open_dataset(spark: SparkSession, root: str) -> Dataset:
    """Open the latest committed version of the dataset at ``root``."""
    version = VersionedFolder(spark, root).latest()
    if version is None:
        raise InvalidInput(f"nothing is published at {root}")
    return load_dataset(spark, version.path)


def load_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Load the dataset in ``folder`` using its metadata sidecar."""
    sidecar = _read_sidecar(spark, folder)
    schema = StructType.fromJson(sidecar["schema"])
    line_breaks = sidecar.get("line_breaks", True)
    parts = (
        [area_order.PartStats(**part) for part in sidecar["parts"]]
        if "parts" in sidecar
        else None
    )
    return Dataset(spark, folder, schema, line_breaks, parts)


def _scan_datasets(
    datasets: Sequence[Dataset], paths: list[str], output_format: str
) -> DataFrame:
    require_choice(output_format, FORMATS, "format")
    reader = datasets[0].spark.read.schema(datasets[0].schema)
    if output_format == "csv":
        reader = reader.options(
            **read_options(any(dataset.line_breaks for dataset in datasets))
        )
    return reader.load(paths, output_format)


def _require_citations(dataset: Dataset) -> None:
    uncited_formats = " and ".join(
        name for name in FORMATS if not has_citation(dataset.citation(name))
    )
    if uncited_formats:
        raise CheckFailed(
            f"{dataset.folder} is not published: no citation in its {uncited_formats}"
        )


def _read_sidecar(spark: SparkSession, folder: str) -> dict:
    path = f"{folder}/{SIDECAR_FILE}"
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
