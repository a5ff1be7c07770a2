"""Exception types and error-handling helpers."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Python exceptions raised when Spark rejects a statement or a job fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class LakeloomError(Exception):
    """Base class for all lakeloom exceptions."""


class InvalidJob(LakeloomError):
    """A job definition is incomplete or inconsistent."""


class InvalidTemplate(LakeloomError):
    """A SQL template is missing or references an undefined variable."""


class InvalidPartition(LakeloomError):
    """The given keys and values are not a valid partition spec for the table."""


class SchemaMismatch(LakeloomError):
    """The result columns do not match the target table's schema."""


class UnsafeLocation(LakeloomError):
    """A location is blank, is a storage root, or contains files that do not belong to the table."""


class SourcesNotReady(LakeloomError):
    """A required upstream partition is not available yet."""


class LoadFailed(LakeloomError):
    """Partition failures must be raised rather than just reported, e.g. when an initial load fails entirely."""


class LoadStopped(LakeloomError):
    """A load was stopped on request. Rerunning it resumes after the last committed batch."""


def format_error(error: BaseException) -> str:
    """Return the full error message, without the stack trace, for reports and logs."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        message = cause.toString()
    else:
        message = str(error).partition("\n\nJVM stacktrace:")[0]
    return message.strip() or type(error).__name__


def is_cancellation(error: BaseException) -> bool:
    """Return whether the error was caused by a Spark job cancellation rather than a failure."""
    return "[SPARK_JOB_CANCELLED]" in format_error(error)
