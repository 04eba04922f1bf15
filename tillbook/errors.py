"""Exception types that let callers and schedulers distinguish between failures."""

from collections.abc import Sequence


class TillbookError(Exception):
    """Base class for all errors that the library raises explicitly."""


class MissingColumnsError(TillbookError, ValueError):
    """The input is missing required columns that have no default."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"the input lacks the required columns {', '.join(missing)}")
        self.missing = list(missing)


class MalformedInputError(TillbookError, ValueError):
    """A file or line could not be parsed during a strict load."""


class KeyConflictError(TillbookError, ValueError):
    """A write would produce a null or duplicate key."""


class InvalidTableNameError(TillbookError, ValueError):
    """A table name is unknown or contains characters other than letters, digits and underscores."""


class TableExistsError(TillbookError):
    """The write target already contains data that must not be overwritten."""


class UnsupportedStatementError(TillbookError, ValueError):
    """A SQL statement is not supported by the warehouse."""


class RowCountMismatchError(TillbookError):
    """The row count in the target database differs from the number of rows written."""


class WarehouseBusyError(TillbookError):
    """Another run is writing to the warehouse."""


class LostLockError(TillbookError):
    """A run could not renew its lease on the warehouse in time, so another may be writing."""


class StaleWarehouseError(TillbookError):
    """No data was loaded into the warehouse within the freshness threshold."""
