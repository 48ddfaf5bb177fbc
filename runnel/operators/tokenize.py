"""Tokenizing lines into keyed, weighted records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.functions.text import tokens


def tokenize(df: DataFrame, text: str = "value", collapse: bool = True, token: str = "token",
             pos: str = "pos", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``text``, with its 0-based position in the line.

    ``collapse=True`` splits at runs of whitespace, ``collapse=False`` at every
    single whitespace character (so doubled spaces give empty tokens).  Lines
    with no tokens (whitespace only, or null) give no rows.  ``keep`` lists the
    columns carried along (default: every column but ``text``).
    """
    keep = [c for c in df.columns if c != text] if keep is None else list(keep)
    return df.select(*keep, F.posexplode(tokens(text, collapse)).alias(pos, token))


def with_unit(df: DataFrame, name: str = "cnt") -> DataFrame:
    """Give each record the weight one, as a ``bigint``."""
    return df.withColumn(name, F.lit(1).cast("long"))
