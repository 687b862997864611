"""Exceptions that abort a job without modifying any data."""

from collections.abc import Iterable


class WarehouseError(Exception):
    """Base class for the library's exceptions."""


class ColumnMismatchError(WarehouseError):
    """Raised when two schemas that must have the same columns differ."""

    def __init__(
        self, subject: str, missing: Iterable[str], unexpected: Iterable[str] = ()
    ):
        self.missing = sorted(missing)
        self.unexpected = sorted(unexpected)
        super().__init__(
            f"{subject}: missing columns {self.missing}, unexpected columns {self.unexpected}"
        )


class TableExistsError(WarehouseError):
    """Raised when a job tries to create a table that already exists."""


class TableNotFoundError(WarehouseError):
    """Raised when a table or backup was never published, or its write did not finish."""


class ConcurrentWriteError(WarehouseError):
    """Raised when another job published the table after this job opened it."""


class IncompleteExtractError(WarehouseError):
    """Raised when a full refresh is rejected because part of its input is missing."""
