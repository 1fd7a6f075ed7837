"""Ratios of counts with exact rounding.

Floating-point division can round ties such as 201/200 the wrong way, which would change published
values. Rounding therefore uses integer arithmetic, with ties rounded away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BIGINT = 2**63 - 1


def ratio(numerator: str, denominator: str, digits: int, per: int = 1) -> Column:
    """Divide two integer SQL expressions, multiply by ``per`` and round to ``digits`` decimals.

    The result is null if either operand is null or the denominator is 0.
    """
    scale = 10**digits
    factor = 2 * per * scale

    def build_quotient_sql(dtype: str) -> str:
        num = f"CAST({numerator} AS {dtype})"
        denom = f"CAST({denominator} AS {dtype})"
        return f"({factor} * {num} + IF({num} < 0, -1, 1) * abs({denom})) DIV (2 * {denom})"

    # DECIMAL avoids overflow but is several times slower, so use it only for very large counts.
    return F.expr(f"""CASE WHEN ({denominator}) = 0 THEN NULL
                 WHEN greatest(abs({numerator}), abs({denominator})) < {_MAX_BIGINT // (factor + 1)}
                 THEN {build_quotient_sql("BIGINT")}
                 ELSE {build_quotient_sql("DECIMAL(19, 0)")}
            END / {scale}D""")


def percent(numerator: str, denominator: str, digits: int = 1) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; see :func:`ratio`."""
    return ratio(numerator, denominator, digits, per=100)
