"""Store one decoded copy of every download, so that its JSON is parsed only once."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions.digests import group_digest, row_digest
from tallyfold.runtime.lookups import measure
from tallyfold.sinks.versions import VersionedFolder
from tallyfold.sources.pages import (
    DECODED_PAGE_SCHEMA,
    DOWNLOAD_KEY,
    HEADER_SCHEMA,
    PAGE_KEY,
    extract_download_headers,
    deduplicate_pages,
    validate_pages,
    write_pages,
)

_PAGE_SCHEMA = f"{DECODED_PAGE_SCHEMA}, content bigint, load int"
_DOWNLOAD_SCHEMA = f"""
    table_id string, batch_id bigint, pages_landed bigint, pages_rejected bigint,
    pages_current bigint, cells bigint, complete boolean, landing bigint, content bigint,
    {HEADER_SCHEMA}, load int"""
_COUNT_COLUMNS = ("pages_landed", "pages_rejected", "pages_current", "cells")

# A download has two digests: one of all its landed pages and one of its current pages' content.
# A page that is refetched unchanged, or that is rejected, changes only the first.
_LANDING_DIGEST = row_digest("page_id", "start_position", "landed_at", "body")
_CONTENT_DIGEST = row_digest(
    *PAGE_KEY, "to_json(table_info)", "axes_json", "cells_json"
)


class DownloadStore:
    """Stores downloads in incremental loads; each is read from the latest load that contains it."""

    def __init__(self, spark: SparkSession, root: str):
        self._loads = VersionedFolder(spark, root)

    def ingest(self, landed_df: DataFrame, *, refresh: bool = False) -> None:
        """Store the downloads in ``landed_df`` and quarantine their invalid pages.

        A download that is already stored is skipped, unless it is incomplete and more pages have
        landed since. With ``refresh``, it is replaced if its pages in ``landed_df`` differ in any
        way from those previously ingested. The JSON of skipped downloads is not parsed again.
        """
        if self._loads.latest():
            pending = measure(
                self._changed(landed_df) if refresh else self._unsettled(landed_df)
            )
            if not pending.max_rows:
                return
            landed_df = pending.join_to(
                landed_df, DOWNLOAD_KEY, "left_semi", spread_by=["page_id"]
            )
        load = self._loads.begin(appends=True)
        load_number = F.lit(load.number)
        path = f"{load.path}/pages"
        deduplicated_df = deduplicate_pages(validate_pages(landed_df))
        write_pages(
            deduplicated_df.withColumns(
                {"content": F.expr(_CONTENT_DIGEST), "load": load_number}
            ),
            path,
        )
        stored_df = landed_df.sparkSession.read.schema(_PAGE_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )
        downloads_df = _summarise_downloads(landed_df, stored_df).join(
            extract_download_headers(stored_df), list(DOWNLOAD_KEY), "left"
        )
        downloads_df.withColumn("load", load_number).write.parquet(
            f"{load.path}/downloads"
        )
        self._loads.commit(load)

    def last_load(self) -> int:
        """Return the latest load number, or 0 if nothing has been loaded."""
        latest = self._loads.latest()
        return latest.number if latest else 0

    def changes(self, since: int) -> DataFrame:
        """Return the downloads ingested after load ``since``, with old and new landed page counts.

        ``change`` is ``added`` for a new download, ``revised`` if the content of its current pages
        changed, or ``refetched`` if it did not.
        """
        versions_df = self._loads.read("downloads", _DOWNLOAD_SCHEMA)
        state_sql = "struct(load, content, pages_landed)"
        return (
            versions_df.groupBy(*DOWNLOAD_KEY)
            .agg(
                F.expr(f"max({state_sql}) FILTER (WHERE load <= {since}) AS before"),
                F.expr(f"max({state_sql}) AS after"),
            )
            .filter(f"after.load > {since}")
            .selectExpr(
                *DOWNLOAD_KEY,
                """CASE WHEN before IS NULL THEN 'added'
                        WHEN before.content = after.content THEN 'refetched'
                        ELSE 'revised' END AS change""",
                "nvl(before.pages_landed, 0) AS pages_before",
                "after.pages_landed AS pages_after",
            )
        )

    def contents(self) -> DataFrame:
        """Return a ``content`` digest of all current pages for each ``table_id``."""
        digest = F.expr(group_digest("content")).alias("content")
        return self._downloads().groupBy("table_id").agg(digest)

    def report(self) -> DataFrame:
        """Return each download's page counts, cell count and completeness flag."""
        return self._downloads().select(*DOWNLOAD_KEY, *_COUNT_COLUMNS, "complete")

    def headers(self) -> DataFrame:
        """Return the table info and dictionaries of every download that has a valid page."""
        readable_df = self._downloads().filter("pages_current > 0")
        return readable_df.select(*DOWNLOAD_KEY, "table_info", "axes")

    def pages(self) -> DataFrame:
        """Return the current pages with their cells."""
        return self._pages().filter("reason IS NULL")

    def quarantine(self) -> DataFrame:
        """Return the rejected pages with their rejection reason and raw body."""
        return self._pages().filter("reason IS NOT NULL")

    def _downloads(self) -> DataFrame:
        return self._without_replaced(self._loads.read("downloads", _DOWNLOAD_SCHEMA))

    def _pages(self) -> DataFrame:
        return self._without_replaced(self._loads.read("pages", _PAGE_SCHEMA))

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        """Filter out download versions that a later load has superseded."""
        if len(self._loads.live()) > 1:
            versions_df = self._loads.read("downloads", _DOWNLOAD_SCHEMA).select(
                *DOWNLOAD_KEY, "load"
            )
            latest_load = F.max("load").over(Window.partitionBy(*DOWNLOAD_KEY))
            superseded = measure(
                versions_df.withColumn("latest", latest_load).filter("load < latest")
            )
            df = superseded.join_to(
                df, versions_df.columns, "left_anti", spread_by=["page_id"]
            )
        return df.drop("load")

    def _unsettled(self, landed_df: DataFrame) -> DataFrame:
        return (
            landed_df.groupBy(*DOWNLOAD_KEY)
            .agg(F.count("*").alias("pages_now"))
            .join(self.report(), list(DOWNLOAD_KEY), "left")
            .filter("complete IS NULL OR (NOT complete AND pages_now > pages_landed)")
            .select(*DOWNLOAD_KEY)
        )

    def _changed(self, landed_df: DataFrame) -> DataFrame:
        incoming_df = landed_df.groupBy(*DOWNLOAD_KEY).agg(
            F.count("*").alias("pages_landed"),
            F.expr(group_digest(_LANDING_DIGEST)).alias("landing"),
        )
        return incoming_df.join(
            self._downloads(), incoming_df.columns, "left_anti"
        ).select(*DOWNLOAD_KEY)


def _summarise_downloads(landed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compute each download's page counts and digests, and check that its pagination is complete.

    A download needs a page at position 1 and at each current page's non-zero ``next_key``.
    It is complete if every referenced position has a current page.
    """
    current_df = stored_df.filter("reason IS NULL")
    position_dfs = [
        landed_df.selectExpr(
            *DOWNLOAD_KEY,
            "1L AS position",
            "1 pages_landed",
            f"{_LANDING_DIGEST} landing",
        ),
        stored_df.selectExpr(
            *DOWNLOAD_KEY, "1L AS position", "int(reason IS NOT NULL) pages_rejected"
        ),
        current_df.selectExpr(
            *DOWNLOAD_KEY,
            "start_position position",
            "1 pages_current",
            "n_cells cells",
            "content",
        ),
        current_df.filter("next_key <> 0").selectExpr(
            *DOWNLOAD_KEY, "next_key AS position"
        ),
    ]
    agg_exprs = [
        F.expr(f"nvl(sum({column}), 0) AS {column}") for column in _COUNT_COLUMNS
    ]
    agg_exprs += [
        F.expr(f"{group_digest(digest)} AS {digest}")
        for digest in ("landing", "content")
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), position_dfs)
        .groupBy(*DOWNLOAD_KEY, "position")
        .agg(*agg_exprs)
        .groupBy(*DOWNLOAD_KEY)
        .agg(*agg_exprs, F.expr("bool_and(pages_current > 0) AS complete"))
    )
