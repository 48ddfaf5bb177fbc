"""Text expressions: the whitespace tokenizer and result formatting.

Tokenizer rule (one line of text in, an array of tokens out):

* whitespace is exactly space, tab, LF, VT, FF and CR; U+00A0 and U+3000 are
  ordinary characters;
* an empty text gives one empty token, a whitespace-only text gives none;
* otherwise trailing whitespace is dropped and the rest is split at each run of
  whitespace (``collapse=True``) or at every single whitespace character
  (``collapse=False``), so leading whitespace yields an empty first token and,
  without collapsing, each extra adjacent whitespace character one more;
* tokens keep case, punctuation and Unicode form; a null text gives no tokens.

Everything is a Catalyst expression (``regexp_replace`` and ``split``), so it
runs inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters, as a Java regex character class:
# space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

_TRAILING = WHITESPACE_CLASS + "+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, collapse: bool = True) -> Column:
    """Array of tokens of ``text`` under the tokenizer rule above."""
    text = _col(text)
    stripped = F.regexp_replace(text, _TRAILING, "")
    pattern = WHITESPACE_CLASS + ("+" if collapse else "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def split_lines(text: Column | str) -> Column:
    """Array of the lines of a text: LF, CR LF or a lone CR ends a line.

    A final line ending does not start an empty last line.
    """
    text = _col(text)
    body = F.regexp_replace(text, "(\\r\\n|\\r|\\n)\\z", "")
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(body, "\\r\\n|\\r|\\n", -1))


def format_arrow_pair(key: Column | str, count: Column | str) -> Column:
    """``key->count``, the text form of a result pair written to a topic."""
    return F.concat(F.coalesce(_col(key), F.lit("null")), F.lit("->"), _col(count).cast("string"))


def format_paren_pair(key: Column | str, count: Column | str) -> Column:
    """``(key,count)``, the text-file form of a result pair."""
    return F.concat(F.lit("("), F.coalesce(_col(key), F.lit("null")), F.lit(","),
                    _col(count).cast("string"), F.lit(")"))
