"""Exceptions that abort a job before it modifies a table."""


class DataQualityError(ValueError):
    """Raised when the input fails a data quality check that the caller chose to enforce."""


class TableExistsError(FileExistsError):
    """Raised when a write in ``fail`` mode targets an existing table."""


class ConvergenceError(RuntimeError):
    """Raised when model fitting reaches its iteration limit without converging."""
