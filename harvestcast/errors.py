"""Exceptions that abort a job."""


class DataError(ValueError):
    """Raised when the input is missing, empty or lacks data required by the job."""


class ValidationError(DataError):
    """Raised when built datasets fail data quality checks and are not published."""
