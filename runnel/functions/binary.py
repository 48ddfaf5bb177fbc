"""Byte expressions for message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(data: Column | str) -> Column:
    """Bytes read as UTF-8 text; each maximal invalid byte sequence becomes one U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(_col(data).cast("string"))


def is_valid_utf8(data: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null input)."""
    return F.is_valid_utf8(_col(data).cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(_col(text), "UTF-8")
