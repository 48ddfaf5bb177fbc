"""Streaming forms of the operators: keyed state, watermarked windows, restartable runs.

Analytic windows are not allowed on streams, so the per-record operators keep
their running state per key in Spark's state store (``applyInPandasWithState``,
Arrow-batched pandas per key and micro-batch).  Within a micro-batch a key's
rows are sorted by the order columns; across micro-batches, arrival order is
the order, so a replay in order gives the same rows as the batch operators.
"""
