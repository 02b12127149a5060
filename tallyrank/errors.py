"""Exceptions that callers can catch and handle."""


class TallyrankError(Exception):
    """Base class for tallyrank exceptions."""


class BadRecordError(TallyrankError):
    """Raised in strict mode when a dump record is not a valid article."""


class OutputExistsError(TallyrankError):
    """Raised when a write would overwrite existing data that the job must not modify."""


class IncompleteInputError(TallyrankError):
    """Raised when an input is missing or the job that wrote it did not finish."""


class StateMismatchError(TallyrankError):
    """Raised when saved state comes from different input or parameters, or changes mid-run."""


class NotConvergedError(TallyrankError):
    """Raised when the iteration limit is reached before the requested tolerance is met."""
