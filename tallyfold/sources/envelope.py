"""Parse portal responses, strictly validating the envelope but not the payload schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.json_text import evaluate_once

# Spark's JSON parsers ignore anything after the first value. Inside this wrapper, trailing text
# either causes a syntax error or displaces the "seal" sentinel. A body cannot forge the sentinel
# because it is the hash of the body itself.
_WRAPPED_BODY_SQL = (
    """concat('{"documents": [', body, ', {"seal": ', xxhash64(body), '}]}')"""
)

# Dictionaries and cells remain JSON strings here, since each may be an array or a single object.
_ENVELOPE_SCHEMA = """
    documents array<struct<seal variant, GET_STATS_DATA struct<
        RESULT struct<STATUS variant>,
        STATISTICAL_DATA struct<
            RESULT_INF struct<NEXT_KEY variant>,
            TABLE_INF map<string, string>,
            CLASS_INF map<string, string>,
            DATA_INF map<string, string>>>>>,
    misfit string"""
_GENERIC_OBJECT_SCHEMA = "struct<documents array<map<string, variant>>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_VALID_STRUCTURE_SQL = r"""
    fits AND status = 0
    AND data.RESULT_INF IS NOT NULL AND data.TABLE_INF IS NOT NULL
    AND map_contains_key(data.CLASS_INF, 'CLASS_OBJ') AND map_contains_key(data.DATA_INF, 'VALUE')
    AND CASE nvl(schema_of_variant(data.RESULT_INF.NEXT_KEY), 'VOID')
            WHEN 'VOID' THEN true
            WHEN 'BIGINT' THEN true
            WHEN 'STRING' THEN CAST(data.RESULT_INF.NEXT_KEY AS STRING) RLIKE r'\A[0-9]+\z'
        END"""


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Validate each ``body`` and replace it with its parsed fields in a single pass.

    ``reason`` is null for a valid response, and otherwise ``not_json``, ``api_error`` (with
    ``api_status``) or ``bad_skeleton``. Valid responses populate ``next_key``, ``table_info``,
    ``axes_json`` and ``cells_json``. Rejected responses keep their raw text in ``rejected_body``.
    """
    reason = f"""CASE WHEN is_json IS NOT TRUE THEN 'not_json'
                      WHEN status <> 0 THEN 'api_error'
                      WHEN ({_VALID_STRUCTURE_SQL}) IS NOT TRUE THEN 'bad_skeleton'
                 END"""
    return (
        _parse_bodies(responses)
        .withColumn("reason", F.expr(reason))
        .selectExpr(
            *[column for column in responses.columns if column != "body"],
            "reason",
            "IF(reason = 'api_error', status, NULL) AS api_status",
            "IF(reason IS NULL, try_cast(data.RESULT_INF.NEXT_KEY AS BIGINT), NULL) AS next_key",
            "IF(reason IS NULL, NULL, body) AS rejected_body",
            "IF(reason IS NULL, data.TABLE_INF, NULL) AS table_info",
            "IF(reason IS NULL, data.CLASS_INF['CLASS_OBJ'], NULL) AS axes_json",
            "IF(reason IS NULL, data.DATA_INF['VALUE'], NULL) AS cells_json",
        )
    )


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``is_json``, ``fits`` (matches the envelope schema), ``status`` and ``data`` columns.

    Only bodies that fail the schema are parsed again, to distinguish syntax errors from type errors.
    """

    def build_single_object_check(parsed_column: str) -> str:
        documents = f"{parsed_column}.documents"
        sentinel_matches = (
            f"try_cast(get({documents}, 1).seal AS BIGINT) = xxhash64(body)"
        )
        return f"size({documents}) = 2 AND {sentinel_matches} AND get({documents}, 0) IS NOT NULL"

    fallback_status = (
        "try_variant_get(get(loose.documents, 0)['GET_STATS_DATA'], '$.RESULT.STATUS')"
    )
    return (
        responses.withColumn(
            "typed",
            evaluate_once(
                F.from_json(
                    F.expr(_WRAPPED_BODY_SQL), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS
                )
            ),
        )
        .selectExpr(
            "*",
            f"typed.misfit IS NULL AND {build_single_object_check('typed')} AS fits",
            "get(typed.documents, 0).GET_STATS_DATA AS response",
        )
        .selectExpr(
            "*",
            f"IF(fits, NULL, try_cast(try_parse_json({_WRAPPED_BODY_SQL}) AS {_GENERIC_OBJECT_SCHEMA})) loose",
        )
        .selectExpr(
            "*", f"IF(fits, response.RESULT.STATUS, {fallback_status}) AS stated"
        )
        .selectExpr(
            "*",
            f"fits OR {build_single_object_check('loose')} AS is_json",
            "IF(schema_of_variant(stated) = 'BIGINT', try_cast(stated AS BIGINT), NULL) AS status",
            "response.STATISTICAL_DATA AS data",
        )
    )
