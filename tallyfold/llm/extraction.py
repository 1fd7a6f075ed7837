"""Main text extraction from web pages, using per-host voting to select the content container.

A single page is unreliable: its comments or sidebar may be longer than its article. The pages of a
site share a few templates, and most of them identify the correct container.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyfold.errors import InvalidInput, require_columns
from tallyfold.llm.columns import unique_column_name
from tallyfold.llm.page_layout import Layout, PathVote
from tallyfold.runtime.lookups import measure
from tallyfold.runtime.workspace import checkpoint

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PATH_VOTE_FIELDS = {
    name: pa.bool_() if name.startswith("is_") else pa.int64()
    for name in PathVote._fields
}
_PATH_VOTES_TYPE = pa.list_(pa.struct(_PATH_VOTE_FIELDS))
_ARTICLES_PER_BOILERPLATE_TEXT = 4


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url_col, _HOST_PATTERN, 1)), F.lit(""))


def select_content_paths(
    pages: DataFrame, min_share: float = 0.1, min_votes: int = 2
) -> DataFrame:
    """Return each ``host`` with the hashes of its content ``paths``, ranked best first.

    Each page votes for the DOM path of its top-scoring container and lists the runners-up. A path
    is selected if it has at least ``min_votes`` and ``min_share`` of its host's votes, so a site
    can have one per template. Selected paths are ranked by win rate on the pages that list them.

    The same voting applies to loose paths, which omit ids and all classes but the first, to handle
    sites where those vary between pages. A loose path with a win rate above 50% ranks after the
    strict paths above 50%, and before all others.

    ``fixtures`` holds the host's boilerplate paths: embedded blocks that meet the same frequency
    threshold and are not specific to one article, because their text is usually a link or is
    identical across many articles.
    """
    require_columns(pages, ["url", "html"], "the pages")
    if not 0 < min_share <= 1:
        raise InvalidInput("the share of votes that wins must be in (0, 1]")

    @F.arrow_udf(from_arrow_type(_PATH_VOTES_TYPE))
    def compute_path_votes(html: pa.Array) -> pa.Array:
        return pa.array(
            [Layout(page.as_py()).ballot() for page in html], _PATH_VOTES_TYPE
        )

    path_stats = checkpoint(
        pages.select(extract_host("url").alias("host"), "html")
        .where("host IS NOT NULL")
        .select("host", F.inline(compute_path_votes("html")))
        .groupBy("host", "path", "is_loose")
        .agg(
            F.count_if(F.col("place") == 0).alias("votes"),
            F.count("place").alias("ballots"),
            F.count("text").alias("insets"),
            F.count_if("is_link").alias("links"),
            F.count_distinct("text").alias("texts"),
            F.count_distinct("article").alias("articles"),
        )
    )
    host_totals = measure(
        path_stats.where("NOT is_loose")
        .groupBy("host")
        .agg(F.sum("votes").alias("total"))
    )
    threshold = F.greatest(F.lit(min_votes), min_share * F.col("total"))
    is_content = F.col("votes") >= threshold
    is_boilerplate = (F.col("insets") >= threshold) & F.expr(
        f"2 * links > insets OR articles >= {_ARTICLES_PER_BOILERPLATE_TEXT} * texts"
    )
    sort_key = F.expr(
        "struct(2 * votes > ballots, NOT is_loose, votes / (ballots + 1), path)"
    )
    return (
        host_totals.join_to(path_stats, ["host"], "inner", spread_by=["path"])
        .where(is_content | is_boilerplate)
        .groupBy("host")
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_content, sort_key)), asc=False
            ).path.alias("paths"),
            F.collect_list(F.when(is_boilerplate, F.col("path"))).alias("fixtures"),
        )
    )


def extract_main_text(
    pages: DataFrame, min_share: float = 0.1, min_votes: int = 2
) -> DataFrame:
    """Add the article ``text`` to ``pages`` (``url``, ``html``), with one block per line.

    Pages are scanned twice: once for :func:`select_content_paths` and once to extract the text from
    the highest-ranked content path on each page. Boilerplate such as menus, adverts and comments is
    removed, character references are decoded, and whitespace within a block is collapsed. Only
    votes are shuffled, unless the selected paths are too large to broadcast.

    A page with a null URL or none of the selected paths falls back to its own best container. Null
    and empty pages give empty text; long, deeply nested and malformed pages are parsed in full.
    Score ties go to the first container, and vote ties to the greater hash. Duplicate rows each
    vote and get the same text. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(
        html: pa.Array, content_paths: pa.Array, boilerplate_paths: pa.Array
    ) -> pa.Array:
        rows = zip(html, content_paths, boilerplate_paths)
        texts = [
            Layout(page.as_py()).extract(
                content.as_py() or (), set(boilerplate.as_py() or ())
            )
            for page, content, boilerplate in rows
        ]
        return pa.array(texts, pa.string())

    host_col, *path_cols = (
        unique_column_name(pages, name) for name in ("host", "paths", "fixtures")
    )
    host_paths = measure(
        select_content_paths(pages, min_share, min_votes).toDF(host_col, *path_cols)
    )
    pages_with_host = pages.withColumn(host_col, extract_host("url"))
    return (
        host_paths.join_to(
            pages_with_host, [host_col], "left", spread_by=["url", "html"]
        )
        .withColumn("text", extract("html", *path_cols))
        .drop(host_col, *path_cols)
    )
