"""Exception types for each job failure mode, so that callers can handle them separately."""

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

# Exceptions Spark raises when query planning or task execution fails.
SPARK_ERRORS = (Py4JError, PySparkException)


class LedgertideError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingInputError(LedgertideError):
    """An input path does not exist."""


class MissingColumnError(LedgertideError):
    """A table is missing a required column."""


class EmptyInputError(LedgertideError):
    """No rows are left to train on, hold out or score."""


class MalformedMonthError(LedgertideError):
    """A month does not match ``yyyy-M`` or ``yyyy-MM`` in strict mode."""


class MalformedRecordError(LedgertideError):
    """A CSV record has more fields than its header, and the job cannot skip records."""


class ModelLoadError(LedgertideError):
    """A saved model is missing or unreadable."""


class PredictionError(LedgertideError):
    """A model was loaded but could not be applied to the rows."""


class WorkspaceError(LedgertideError):
    """No shared working directory is available, or an output path already exists."""


class ZeroFilledWarning(UserWarning):
    """Features expected by the model are missing from the table and are filled with zeros."""
