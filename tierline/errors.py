"""Exceptions and warnings raised by jobs."""

import warnings


class CommitConflict(RuntimeError):
    """Another writer committed to the table after this one had read it."""


class CheckFailed(RuntimeError):
    """A data quality check failed and aborted the job."""


class CheckWarning(UserWarning):
    """A potential data quality issue was detected."""


class CheckFailedWarning(CheckWarning):
    """A data quality check failed, but the job continued so it could return its results."""


def report_check_failure(message: str, strict: bool) -> None:
    """Raise ``CheckFailed`` if ``strict`` is set; otherwise emit a ``CheckFailedWarning``."""
    if strict:
        raise CheckFailed(message)
    warnings.warn(message, CheckFailedWarning, stacklevel=2)
