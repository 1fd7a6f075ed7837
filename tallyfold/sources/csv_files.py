"""The shared CSV dialect and I/O for the geography files: boundary notices and merger events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.errors import require_columns
from tallyfold.operators.mergers import EVENT_COLUMNS
from tallyfold.operators.notices import NOTICE_COLUMNS
from tallyfold.runtime import files
from tallyfold.runtime.workspace import new_scratch_path
from tallyfold.sources.tables import EVENT_SCHEMA, create_settings_table

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unicode noncharacters, which should never occur in real text.
_NULL_SENTINEL = "\ufdd0\ufdd1"

# Maps the headers of the downloaded notice list to internal column names.
OFFICIAL_NOTICE_HEADERS = {
    "標準地域コード": "area_code",
    "都道府県": "prefecture",
    "市区町村": "municipality",
    "廃置分合等施行年月日": "effective_date",
    "改正事由": "reason",
}

# Encodings that Spark supports without spark.sql.legacy.javaCharsets.
_STANDARD_ENCODINGS = {
    "us-ascii",
    "iso-8859-1",
    "utf-8",
    "utf-16",
    "utf-16be",
    "utf-16le",
}


def has_line_break(df: DataFrame) -> str:
    """Return a SQL predicate matching rows with a line break in any string column."""
    string_columns = [f"`{name}`" for name, dtype in df.dtypes if dtype == "string"]
    conditions = [
        f"contains({column}, '{newline}')"
        for column in string_columns
        for newline in (r"\n", r"\r")
    ]
    return " OR ".join(conditions) or "false"


def read_options(multiline: bool) -> dict[str, object]:
    """Return reader options that round-trip data written with ``CSV_DIALECT``.

    A task that starts mid-file cannot tell whether it is inside a quoted field. Files with
    ``multiline`` values are therefore read by a single task, while other files are split by size.
    An empty field is read as null. The ``nullValue`` sentinel prevents a quoted empty string
    (``""``) from also being read as null.
    """
    return {
        **CSV_DIALECT,
        "multiLine": multiline,
        "mode": "FAILFAST",
        "nullValue": _NULL_SENTINEL,
    }


def read_notices(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read the notice list as strings, raising if the date or reason column is missing.

    Reasons are multiline, so each file is read by one task; pass a large list as a folder of files.
    Encodings such as Shift_JIS need a config setting that should not leak into the caller's
    session, so those lists are converted to Parquet in a separate session.
    """
    read_session = spark
    if encoding.lower() not in _STANDARD_ENCODINGS:
        read_session = spark.newSession()
        read_session.conf.set("spark.sql.legacy.javaCharsets", "true")
    notices = read_session.read.csv(
        path, **CSV_DIALECT, multiLine=True, encoding=encoding, enforceSchema=False
    ).withColumnsRenamed(OFFICIAL_NOTICE_HEADERS)
    require_columns(notices, NOTICE_COLUMNS, path)
    if read_session is spark:
        return notices
    staging_path = new_scratch_path(spark, "notice-list")
    notices.write.parquet(staging_path)
    return spark.read.parquet(staging_path)


def write_events(events: DataFrame, path: str) -> None:
    """Write events to a new CSV folder, sorting each file by year and old code for readability."""
    sorted_events = events.select(*EVENT_COLUMNS).sortWithinPartitions(
        "year", "old_code"
    )
    sorted_events.write.csv(path, **CSV_DIALECT)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed events or manual corrections.

    Lines starting with ``#`` are comments, the ``kind`` column is optional, and a missing file
    returns an empty DataFrame. A non-numeric year fails the read.
    """
    if not files.exists(spark, path):
        return create_settings_table(spark, [], EVENT_SCHEMA)
    events = spark.read.csv(path, **CSV_DIALECT, comment="#", enforceSchema=False)
    if "kind" not in events.columns:
        events = events.withColumn("kind", F.lit(None).cast("string"))
    require_columns(events, EVENT_COLUMNS, path)
    return events.withColumn("year", F.col("year").cast("smallint")).select(
        *EVENT_COLUMNS
    )
