"""Store a dataset's attribution in its Parquet folder, without duplicating a large one.

A small attribution is embedded in every file's footer, so a file shared on its own still has it.
A large one is stored once in a sidecar file, which the footers reference by digest.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tallyfold.runtime import files
from tallyfold.sources.catalog import Attribution

MAX_FOOTER_BYTES = 16 << 10

# Parquet readers ignore files whose names start with an underscore.
ATTRIBUTION_FILE = "_attribution.json"

# The footer stores the attribution as metadata on the first column.
_FOOTER_KEY = "attribution"


def write_with_attribution(
    rows: DataFrame, folder: str, attribution: Attribution, **options: object
) -> None:
    """Write ``rows`` to a new Parquet folder with attribution metadata."""
    payload = json.dumps(asdict(attribution), ensure_ascii=False)
    use_sidecar = len(payload.encode()) > MAX_FOOTER_BYTES
    metadata = (
        {"stored_in": ATTRIBUTION_FILE, "sha256": _digest(payload)}
        if use_sidecar
        else asdict(attribution)
    )
    attributed_df = rows.withMetadata(rows.columns[0], {_FOOTER_KEY: metadata})
    attributed_df.write.options(**options).parquet(folder)
    if use_sidecar:
        files.write_text(rows.sparkSession, f"{folder}/{ATTRIBUTION_FILE}", payload)


def read_attribution(spark: SparkSession, folder: str) -> Attribution | None:
    """Return a Parquet folder's attribution, or None if it is missing or fails the digest check."""
    metadata = spark.read.parquet(folder).schema[0].metadata.get(_FOOTER_KEY)
    if metadata and "sha256" in metadata:
        path = f"{folder}/{ATTRIBUTION_FILE}"
        payload = files.read_text(spark, path) if files.exists(spark, path) else ""
        metadata = (
            json.loads(payload) if _digest(payload) == metadata["sha256"] else None
        )
    return Attribution(**metadata) if metadata else None


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
