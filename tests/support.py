"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfold.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, *rows: tuple | dict) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or a census table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_census(folder: Path, **tables: Sequence[tuple | dict]) -> str:
    """Append a Parquet file to each named table in ``folder``. Other tables start out empty."""
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(schema, tables.get(name, [])), part_file)
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows, optionally selecting ``columns``, for comparison with :func:`multiset`."""
    return multiset(*(df.select(*columns) if columns else df).collect())


def multiset(*rows: Sequence) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(
        tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain("formatted")`` would print it."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the census tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as ``sql`` run in DuckDB."""
    connection = connect_duckdb(data_dir)
    connection.register("result", result)
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def get_schema(table: str) -> list[tuple]:
        return [
            column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()
        ]

    assert get_schema("result") == get_schema("expected")
    assert connection.execute("FROM result EXCEPT ALL FROM expected").fetchall() == []
    assert connection.execute("FROM expected EXCEPT ALL FROM result").fetchall() == []


def response(
    cells=(), axes=(), *, status=0, title="Made-up table", **result_info
) -> dict:
    """Build a mock portal response. ``cells`` and ``axes`` (list or single object) are used as is."""
    return {
        "GET_STATS_DATA": {
            "RESULT": {"STATUS": status},
            "STATISTICAL_DATA": {
                "RESULT_INF": result_info,
                "TABLE_INF": {
                    "@id": "T",
                    "STAT_NAME": {"$": "Count"},
                    "TITLE": {"$": title},
                },
                "CLASS_INF": {"CLASS_OBJ": axes},
                "DATA_INF": {"VALUE": cells},
            },
        }
    }


def axis(axis_id: str, *entries: tuple, name: str = "axis") -> dict:
    """Build an axis from ``(code, name, level, parent)`` tuples. Trailing fields are optional."""
    classes = [
        dict(zip(("@code", "@name", "@level", "@parentCode"), entry))
        for entry in entries
    ]
    return {
        "@id": axis_id,
        "@name": name,
        "CLASS": classes[0] if len(classes) == 1 else classes,
    }


def page(page_id: int, body, *, table="T", batch=1, start=1, minute=0) -> tuple:
    """Build a pages table row, serialising ``body`` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    landed_at = datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    return page_id, table, batch, start, landed_at, text
