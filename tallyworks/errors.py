"""Exceptions for user-actionable job failures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


class TallyworksError(Exception):
    """Base class for tallyworks exceptions."""


class DataCheckError(TallyworksError):
    """A strict-mode run found invalid input and aborted before writing.

    The message includes reject counts and a sample. ``findings`` holds all rejects, keyed by type.
    """

    def __init__(self, message: str, findings: Mapping[str, DataFrame]):
        super().__init__(message)
        self.findings = dict(findings)


class SourceError(TallyworksError):
    """An input is missing, unreadable or lacks a required column."""


class ConcurrentWriteError(TallyworksError):
    """Another writer modified the table first. Nothing was committed, so it is safe to retry."""
