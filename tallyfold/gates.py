"""A result DataFrame with the validation findings that determine whether it can be published."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from tallyfold.errors import CheckFailed
from tallyfold.runtime.workspace import write_table

log = logging.getLogger(__name__)

EXAMPLES_PER_ERROR = 3


@dataclass(frozen=True)
class ValidationResult:
    """Result rows and named tables of findings. The rows are available even if validation fails.

    Attributes:
        rows: The result or summary DataFrame.
        blocking: Tables of findings that fail validation if any is non-empty.
        advisory: Tables of findings that are reported but never fail validation.
    """

    rows: DataFrame
    blocking: Mapping[str, DataFrame] = field(default_factory=dict)
    advisory: Mapping[str, DataFrame] = field(default_factory=dict)

    @cached_property
    def errors(self) -> list[str]:
        """One error message, with example rows, for each non-empty blocking table."""
        examples_by_name = {
            name: df.take(EXAMPLES_PER_ERROR) for name, df in self.blocking.items()
        }
        return [
            f"{name}, for example {[row.asDict() for row in examples]}"
            for name, examples in examples_by_name.items()
            if examples
        ]

    def require(self) -> DataFrame:
        """Return the rows, or raise :class:`CheckFailed` if there are blocking findings."""
        if self.errors:
            raise CheckFailed("; ".join(self.errors))
        return self.rows

    def report(self) -> DataFrame:
        """Log blocking findings as errors and return the rows without raising."""
        for error in self.errors:
            log.error("blocking: %s", error)
        return self.rows

    def save(self, folder: str) -> ValidationResult:
        """Write the rows and findings to a new folder and return a result backed by those files."""

        def write_findings(
            kind: str, findings: Mapping[str, DataFrame]
        ) -> dict[str, DataFrame]:
            return {
                name: write_table(df, f"{folder}/{kind}/{name}")
                for name, df in findings.items()
            }

        return ValidationResult(
            write_table(self.rows, f"{folder}/rows"),
            write_findings("blocking", self.blocking),
            write_findings("advisory", self.advisory),
        )
