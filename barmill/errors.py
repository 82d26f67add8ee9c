"""Exceptions that callers can handle."""


class BarmillError(Exception):
    """Base class of this package's errors."""


class SettingsError(BarmillError, ValueError):
    """A setting is unknown, missing or invalid."""


class UnsupportedFormatError(SettingsError):
    """The requested report format is neither CSV nor Parquet."""


class SourceFormatError(BarmillError):
    """A source file is unreadable, or a strict read found a missing column or malformed value."""


class LedgerFormatError(BarmillError):
    """The stored ledger does not have exactly the columns ``date`` and ``processing_time``."""


class MigrationError(BarmillError):
    """The row count of a migrated partition does not match its source file."""


class ReportFormatError(BarmillError):
    """A stored report is missing a configured column, or is not in the configured encoding."""


class CompactionError(BarmillError):
    """Compaction would change the row count of a date partition."""


class StreamOrderError(BarmillError):
    """A batch contains an out-of-order row that precedes one whose result is already final."""
