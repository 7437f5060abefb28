"""Read-only audits of the data that the daily run drops, overwrites or does not validate."""
