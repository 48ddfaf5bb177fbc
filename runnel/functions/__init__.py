"""Column expressions shared by the operators (all JVM-side built-ins)."""

from runnel.functions.text import (WHITESPACE_CLASS, format_arrow_pair, format_paren_pair,
                                   split_lines, tokens)
from runnel.functions.binary import is_valid_utf8, utf8_bytes, utf8_text
from runnel.functions.time import epoch_micros, iso_utc_text, zone_minute_bucket

__all__ = [
    "WHITESPACE_CLASS", "tokens", "split_lines", "format_arrow_pair", "format_paren_pair",
    "utf8_text", "utf8_bytes", "is_valid_utf8",
    "epoch_micros", "iso_utc_text", "zone_minute_bucket",
]
