"""Library exceptions and input validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class TallyfoldError(Exception):
    """Base class for all tallyfold exceptions."""


class InvalidInput(TallyfoldError, ValueError):
    """Raised when an argument, setting or input schema is invalid."""


class CheckFailed(TallyfoldError):
    """Raised when data fails a check that must pass before it is used or published."""


def require_columns(rows: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise if ``rows`` is missing any of ``columns``; ``label`` names the input in the error."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise InvalidInput(f"{label} lacks the columns {missing}; found {rows.columns}")


def require_choice(value: str, choices: Iterable[str], label: str) -> None:
    """Raise if ``value`` is not in ``choices``; ``label`` names the input in the error."""
    choices = list(choices)
    if value not in choices:
        raise InvalidInput(
            f"unknown {label} {value!r}; choose from {', '.join(choices)}"
        )
