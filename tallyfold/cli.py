"""Command-line interface. Each command calls a job or validator with its options as arguments.

The exit code is 0 on success, 1 if a check fails and 2 for invalid input, so a scheduler can use
it to block a release.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfold.census.datasets import DATASET_SPECS
from tallyfold.errors import CheckFailed, InvalidInput, require_choice
from tallyfold.gates import ValidationResult
from tallyfold.plans.geography import views
from tallyfold.plans.ingest import downloads, layouts, notices
from tallyfold.plans.quality import corrections, figures, geography
from tallyfold.plans.reconciliation import comparisons, preliminary
from tallyfold.plans.registry import discover_jobs
from tallyfold.plans.release import dashboard, exports, gated, ordered, rebase, refresh
from tallyfold.plans.series import assembly, build, fact_tables, published
from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.session import build_session
from tallyfold.sinks.buckets import list_runs, store_gate
from tallyfold.sinks.publish import FORMATS
from tallyfold.streaming.notices import event_changes, stream_notice_events
from tallyfold.streaming.pages import page_changes, stream_page_ingest

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

# Spark scans the largest file first, so restore write order to keep findings sorted by importance.
WRITE_ORDER_COLUMNS = ("_metadata.file_name", "_metadata.row_index")

# Map each job that returns a validator's rows to that validator.
JOB_VALIDATORS = {
    "area_check": geography.area_gate,
    "area_hierarchy": downloads.hierarchy_gate,
    "attribution_audit": exports.attribution_gate,
    "build_all_datasets": build.build_gate,
    "crossfact_check": comparisons.crossfact_gate,
    "dataset_layout_approval": layouts.approval_gate,
    "gated_release": gated.series_release_gate,
    "override_impact": corrections.correction_gate,
    "provenance_check": figures.provenance_gate,
    "reconcile_preliminary": preliminary.preliminary_gate,
    "rollup_prefecture": views.prefecture_rollup_gate,
    "rollup_region": views.region_rollup_gate,
    "sanity_check": figures.sanity_gate,
    "schema_drift_check": layouts.drift_gate,
    "status_domain": figures.status_gate,
    "age3_edition_export": partial(exports.editions_gate, family="age3class"),
    "population_edition_export": partial(exports.editions_gate, family="population"),
    **{
        job: partial(published.series_gate, job)
        for job in (*DATASET_SPECS, *published.VARIANTS)
    },
}


def run_job(
    spark: SparkSession, job: str, data_dir: str
) -> DataFrame | ValidationResult:
    """Run a job by name with default arguments. Jobs with a validator fail if validation fails."""
    jobs = discover_jobs()
    require_choice(job, sorted(jobs), "job")
    return JOB_VALIDATORS.get(job, jobs[job])(spark, data_dir)


COMMANDS = {
    "ingest": downloads.cube_ingest,
    "ingest-revisions": refresh.take_in_revisions,
    "ingest-notices": notices.ingest_notice_file,
    "follow-pages": stream_page_ingest,
    "follow-notices": stream_notice_events,
    "page-changes": page_changes,
    "event-changes": event_changes,
    "list-runs": list_runs,
    "approve-layouts": layouts.schema_snapshot_update,
    "approve-dataset": layouts.approval_gate,
    "build": build.build_gate,
    "build-facts": fact_tables.edition_facts,
    "build-and-release": gated.series_release_gate,
    "refresh": refresh.refresh_series,
    "export-editions": exports.editions_gate,
    "publish-folded": ordered.ordered_series_publish,
    "read-areas": ordered.read_areas,
    "release": dashboard.dashboard_release,
    "rebase": rebase.new_edition_rebase,
    "hierarchy": downloads.hierarchy_gate,
    "rollup-prefectures": views.prefecture_rollup_gate,
    "rollup-regions": views.region_rollup_gate,
    "review-corrections": corrections.correction_gate,
    "check-layouts": layouts.drift_gate,
    "check-areas": geography.area_gate,
    "check-crossfact": comparisons.crossfact_gate,
    "check-sanity": figures.sanity_gate,
    "check-provenance": figures.provenance_gate,
    "check-preliminary": preliminary.preliminary_gate,
    "check-attribution": exports.attribution_gate,
    "check-release": dashboard.release_gate,
    "check-site": dashboard.site_gate,
    "check-store": store_gate,
    "run": run_job,
}

OPTIONS = {
    "job": ("job", {"help": "for example aging_rate"}),
    "family": ("family", {"help": "for example age3class"}),
    "csv_path": (
        "csv_path",
        {"help": "the notice list: a CSV file or a folder of them"},
    ),
    "folder": ("folder", {"help": "the folder of the release, dataset or store"}),
    "data_dir": ("--data-dir", {"help": "the folder of the census tables"}),
    "out_dir": (
        "--out-dir",
        {"help": "where stored sources and published datasets are kept"},
    ),
    "facts_dir": (
        "--facts-dir",
        {"required": True, "help": "the folder for the fact tables"},
    ),
    "json_dir": (
        "--json-dir",
        {"help": "read response files from here instead of the table"},
    ),
    "datasets": (
        "--datasets",
        {"nargs": "+", "help": "the series to build; default all"},
    ),
    "dataset": ("--dataset", {"help": "a family; for layouts and refreshes, a series"}),
    "families": (
        "--families",
        {"nargs": "+", "help": "the families whose tables to export"},
    ),
    "mode": (
        "--mode",
        {"choices": assembly.MODES, "help": "how to combine municipal editions"},
    ),
    "base_year": (
        "--base-year",
        {"type": int, "help": "the year whose boundaries to use"},
    ),
    "new_year": ("--new-year", {"type": int, "help": "the year of the new census"}),
    "refresh": (
        "--refresh",
        {"action": "store_true", "help": "take in changed sources"},
    ),
    "encoding": ("--encoding", {"help": "for example Shift_JIS; default UTF-8"}),
    "allowed": (
        "--allowed",
        {"nargs": "*", "help": "the municipalities that may be published"},
    ),
    "columns": (
        "--columns",
        {"nargs": "+", "help": "the columns that hold area codes"},
    ),
    "with_csv": (
        "--with-csv",
        {"action": "store_true", "help": "search CSV and TSV files too"},
    ),
    "areas": ("--areas", {"nargs": "+", "help": "area codes"}),
    "output_format": (
        "--output-format",
        {"choices": FORMATS, "help": "the files to read"},
    ),
    "rows_per_file": (
        "--rows-per-file",
        {"type": int, "help": "about how many rows a file holds"},
    ),
    "compact": (
        "--compact",
        {"action": "store_true", "help": "first merge the stored batches"},
    ),
    "since": (
        "--since",
        {"type": int, "help": "the last commit that a consumer has seen"},
    ),
    "until": (
        "--until",
        {"type": int, "help": "the commit to stop at; default the last"},
    ),
    "interval": (
        "--interval",
        {"help": "keep running and look this often, as in '5 minutes'"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. Omitted options fall back to the function's defaults."""
    parser = argparse.ArgumentParser(
        prog="tallyfold", description="Build and check census series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            flag, settings = OPTIONS[parameter.name]
            if flag.startswith("--") and parameter.default is parameter.empty:
                settings = {**settings, "required": True}
            subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--report-dir", help="a new folder for the result and all findings"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, write its report, print a preview and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    report_dir = options.pop("report_dir", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        report_dir = report_dir or new_scratch_path(spark, "report")
        result = COMMANDS[command](spark, **options)
    except CheckFailed as exc:
        log.error("%s", exc)
        return 1
    except InvalidInput as exc:
        log.error("%s", exc)
        return 2
    validation = (
        result if isinstance(result, ValidationResult) else ValidationResult(result)
    ).save(report_dir)
    for title, df in {
        command: validation.rows,
        **validation.blocking,
        **validation.advisory,
    }.items():
        print(title)
        df.orderBy(*WRITE_ORDER_COLUMNS).show(PREVIEW_ROWS)
    log.info("the whole report is in %s", report_dir)
    validation.report()
    return 1 if validation.errors else 0
