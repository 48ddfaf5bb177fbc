"""Keyed stream analytics on Spark.

Operators are plain functions from DataFrame to DataFrame: tokenizing text,
per-record running aggregates, tumbling, sliding, session and count-triggered
windows, per-key state with expiry, ordered batching, and the projections that
read and write message-log records and time-bucketed files.  The same logic is
offered in batch form (window functions and aggregates planned by Catalyst) and
in streaming form (Structured Streaming with keyed state).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
