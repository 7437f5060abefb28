"""Structured Streaming jobs that keep tables up to date between daily runs.

Feed revisions and third-party counts arrive weeks late and must not be dropped, so no job uses a
watermark. Unbounded state is kept in a day-partitioned table instead of Spark's state store. Each
micro-batch only appends its own reduced rows, which are merged on read and compacted in a separate
step. Results do not depend on arrival order, batch sizes or restarts.
"""
