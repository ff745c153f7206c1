"""Exceptions raised for expected job failures."""

from __future__ import annotations

from pyspark.sql import DataFrame


class TickwrightError(Exception):
    """Base class for this library's exceptions."""


class NoDataError(TickwrightError):
    """Raised when a required snapshot or saved model does not exist."""


class QualityGateError(TickwrightError):
    """Raised when input fails the strict quality gate; ``report`` holds one row per check."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report
