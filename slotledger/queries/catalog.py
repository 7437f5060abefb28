"""Registry for looking up the built-in queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from slotledger.queries import audits, models, refresh, reports, steps, storage, streams


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (refresh, storage, audits, reports, models, streams, steps)
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
