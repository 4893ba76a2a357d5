"""Exceptions for user-actionable job failures."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Python exception types raised for Spark and file system failures.
SPARK_ERRORS = (Py4JJavaError, PySparkException)


class ClaimsiftError(Exception):
    """Base class for expected failures, which the CLI reports without a traceback."""


class NoUsableSource(ClaimsiftError):
    """None of the candidate paths contains a usable dataset."""


class EmptyDataset(ClaimsiftError):
    """A job that requires rows received an empty dataset."""


class MissingColumn(ClaimsiftError, ValueError):
    """The table has no column for a role required by an operator."""


class OverlappingLocations(ClaimsiftError):
    """Writing the output would overwrite or pollute the input or an unrelated directory."""


class VerificationFailed(ClaimsiftError):
    """The data read back does not match the data written."""


class ConflictingWrite(ClaimsiftError):
    """A stored table was modified by another writer or has a different schema."""


class NoSharedFolder(ClaimsiftError):
    """The cluster has no shared directory configured for intermediate tables."""
