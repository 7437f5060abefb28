"""Exceptions for failures that require operator intervention."""


class LedgerError(Exception):
    """Base class for the library's exceptions."""


class MissingInput(LedgerError):
    """A required feed, file, table or version does not exist."""


class AppendCancelled(LedgerError):
    """The feed overlaps history or leaves a gap, and the policy does not allow that."""


class UnparseableEstimates(LedgerError):
    """A run in strict mode found an estimate that is neither a number nor a placeholder."""


class InvalidLayout(LedgerError):
    """An export layout references a missing, ambiguous or duplicate column."""


class WriteConflict(LedgerError):
    """An output cannot be published without overwriting another writer's data."""


class UnreadableFiles(LedgerError):
    """An input directory contains files that Spark would skip or fail to open due to their names."""
