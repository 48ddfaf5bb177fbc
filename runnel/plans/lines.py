"""Jobs over received text lines (``socket_lines``): tokens, word counts, windows, sinks.

Every job first drops re-read copies of a line (same ``line_id``) and splits
each line into tokens (see :mod:`runnel.functions.text`).  Running counts
order a word's occurrences by ``(received_at, line_id, pos)`` and emit one row
per occurrence; windowed counts take the line's ``received_at`` as the token's
time.

The ``*_SQL`` constants state the same results in plain SQL over the table
``socket_lines``; the tests run them on an independent engine as a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import format_arrow_pair, format_paren_pair
from runnel.functions.time import iso_utc_text
from runnel.operators.batching import emit_full_batches
from runnel.operators.prefix import Prefix
from runnel.operators.running import (running_aggregate, running_by_subkey, running_count,
                                      running_history, running_reduce, running_sum, running_sum_ttl)
from runnel.operators.windows import gap_when_contains, session, sliding, tumbling, window_reduce
from runnel.plans.common import (LINE_ORDER, LINE_TOKEN_ID, distinct_lines, line_time_buckets, line_tokens,
                                 lines)
from runnel.session import new_job_folder
from runnel.sinks.files import (read_csv, read_time_buckets, with_time_bucket, write_csv, write_text,
                                write_time_buckets)
from runnel.sinks.kafka import keyed_messages, value_messages
from runnel.sinks.messages import publish, read_messages

WINDOW = "10 seconds"
SLIDE = "5 seconds"
SESSION_GAP = "10 seconds"
LONG_GAP, SHORT_GAP = "5 seconds", "1 second"
TTL_SECONDS = 5.0
TRIGGER_COUNT = 3
BATCH_SIZE = 3
BUCKET_ZONE = "Asia/Shanghai"
BUCKET_PATTERN = "yyyy-MM-dd-HH:mm"
# A part file rolls after about 10 KiB; a result row takes about 16 bytes.
ROWS_PER_PART_FILE = 10 * 1024 // 16
COUNTS_TOPIC = "word-counts"


# ---------------------------------------------------------------- tokens

def _tokens(spark: SparkSession, folder: str, collapse: bool, *cols: str) -> DataFrame:
    return line_tokens(distinct_lines(spark, folder, "line_id", "value", *cols), collapse)


def tokenize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token, splitting at runs of whitespace: ``line_id, pos, token``."""
    return _tokens(spark, folder, True).select("line_id", "pos", F.col("word").alias("token"))


def tokenize_single(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token, splitting at every whitespace character (empty tokens kept)."""
    return _tokens(spark, folder, False).select("line_id", "pos", F.col("word").alias("token"))


def unit_weight_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every token paired with the weight one: ``line_id, pos, word, cnt``."""
    return _tokens(spark, folder, True).select("line_id", "pos", "word", F.lit(1).cast("long").alias("cnt"))


# ---------------------------------------------------------------- totals

def word_totals(spark: SparkSession, folder: str, collapse: bool = True) -> DataFrame:
    """Occurrences of each distinct token: ``word, cnt``.

    One shuffle of the lines (dropping re-reads), then a partial count per
    word before the second, small shuffle.
    """
    return _tokens(spark, folder, collapse).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship word count: total occurrences of each token over all lines."""
    return word_totals(spark, folder)


def stream_word_count_update(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-word totals of the streaming word count (batch form: the same totals)."""
    return word_totals(spark, folder)


def format_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's total rendered as ``word->count``."""
    return word_totals(spark, folder).select(format_arrow_pair("word", "cnt").alias("value"))


# ---------------------------------------------------------------- running counts

def _raw_tokens(spark: SparkSession, folder: str, collapse: bool):
    raw = lines(spark, folder, "line_id", "received_at", "value")
    return line_tokens(raw, collapse), line_time_buckets(raw)


def running_word_counts(spark: SparkSession, folder: str, collapse: bool = True) -> DataFrame:
    """For every token occurrence, its word's occurrences so far: ``word, cnt`` and the order columns.

    Re-read lines are dropped inside the same exchange that groups a word's
    occurrences, so the running count costs one shuffle of the tokens; hot
    words are split into time buckets (see :mod:`runnel.operators.prefix`).
    """
    toks, bucket = _raw_tokens(spark, folder, collapse)
    return running_count(toks, ["word"], LINE_ORDER, "cnt", bucket, LINE_TOKEN_ID)


def print_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per token, splitting at whitespace runs: one ``(word, cnt)`` per occurrence."""
    return running_word_counts(spark, folder, True).select("word", "cnt")


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per token, splitting at every single whitespace character."""
    return running_word_counts(spark, folder, False).select("word", "cnt")


def value_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count kept as one value per word, starting from zero."""
    toks, bucket = _raw_tokens(spark, folder, True)
    res = running_sum(toks.withColumn("one", F.lit(1).cast("long")), ["word"], LINE_ORDER, "one", "cnt", 0,
                      bucket, LINE_TOKEN_ID)
    return res.select("word", "cnt")


def list_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count as the re-summed list of a word's unit weights."""
    toks, bucket = _raw_tokens(spark, folder, True)
    res = running_history(toks.withColumn("one", F.lit(1).cast("long")), ["word"], LINE_ORDER, "one",
                          "_len", "cnt", bucket, LINE_TOKEN_ID)
    return res.select("word", "cnt")


def map_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count kept as the map entry for the word under its own key."""
    toks, bucket = _raw_tokens(spark, folder, True)
    d = toks.withColumn("one", F.lit(1).cast("long")).withColumn("entry", F.col("word"))
    res = running_by_subkey(d, ["word"], "entry", LINE_ORDER, "one", "cnt", bucket, LINE_TOKEN_ID)
    return res.select("word", "cnt")


def reducing_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count as a per-word reduce of unit weights with addition."""
    toks, bucket = _raw_tokens(spark, folder, True)
    res = running_reduce(toks.withColumn("one", F.lit(1).cast("long")), ["word"], LINE_ORDER, "one", "sum",
                         "cnt", bucket, LINE_TOKEN_ID)
    return res.select("word", F.col("cnt").cast("long").alias("cnt"))


def aggregating_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count as an aggregate with an accumulator (occurrences) and a result."""
    toks, bucket = _raw_tokens(spark, folder, True)
    acc = {"_acc": Prefix("count", F.lit(1))}
    res = running_aggregate(toks, ["word"], LINE_ORDER, acc, F.col("_acc").cast("long"), "cnt", bucket,
                            LINE_TOKEN_ID)
    return res.select("word", "cnt")


def ttl_state_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count whose per-word state expires after 5 s without the word.

    Tokens split at every single whitespace character; an occurrence 5 s or
    more after the word's previous one restarts its count.
    """
    toks, bucket = _raw_tokens(spark, folder, False)
    res = running_sum_ttl(toks.withColumn("one", F.lit(1).cast("long")), ["word"], "received_at", LINE_ORDER,
                          TTL_SECONDS, "one", "cnt", bucket, LINE_TOKEN_ID)
    return res.select("word", "cnt", "received_at")


def count_trigger_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """At every third occurrence of a word, its count of all occurrences so far."""
    counts = running_word_counts(spark, folder, True)
    return counts.where(F.col("cnt") % TRIGGER_COUNT == 0).select("word", "cnt")


def buffered_sink_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts released in global groups of exactly three, in occurrence order."""
    toks, bucket = _raw_tokens(spark, folder, True)
    counts = running_count(toks, ["word"], LINE_ORDER, "cnt", bucket, LINE_TOKEN_ID)
    return emit_full_batches(counts, LINE_ORDER, BATCH_SIZE, (), "batch_no", bucket).select(
        "batch_no", "word", "cnt")


# ---------------------------------------------------------------- windows

def _timed_tokens(spark: SparkSession, folder: str, time: str = "received_at") -> DataFrame:
    return _tokens(spark, folder, True, time)


def _count() -> dict:
    return {"cnt": F.count(F.lit(1))}


def tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word and 10-second window of receive time."""
    return tumbling(_timed_tokens(spark, folder), ["word"], "received_at", WINDOW, _count())


def sent_time_tumbling_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word and 10-second window of the client's send time (unstamped lines dropped)."""
    toks = _timed_tokens(spark, folder, "sent_at").where(F.col("sent_at").isNotNull())
    return tumbling(toks, ["word"], "sent_at", WINDOW, _count())


def sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word in 10-second windows starting every 5 seconds."""
    return sliding(_timed_tokens(spark, folder), ["word"], "received_at", WINDOW, SLIDE, _count())


def session_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word and session closed by 10 seconds without the word.

    Large inputs find sessions with prefix scans split by time buckets, so a
    hot word is spread over many tasks.
    """
    bucket = line_time_buckets(lines(spark, folder, "received_at"))
    return session(_timed_tokens(spark, folder), ["word"], "received_at", SESSION_GAP, _count(),
                   order=["line_id", "pos"], bucket=bucket)


def dynamic_session_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per word and session; the gap is 5 s for words containing ``a``, else 1 s."""
    bucket = line_time_buckets(lines(spark, folder, "received_at"))
    toks = _timed_tokens(spark, folder)
    return session(toks, ["word"], "received_at", gap_when_contains("word", "a", LONG_GAP, SHORT_GAP), _count(),
                   order=["line_id", "pos"], bucket=bucket)


def window_reduce_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Unit pairs folded per word and 10-second window by adding their counts."""
    toks = _timed_tokens(spark, folder).withColumn("one", F.lit(1).cast("long"))
    return window_reduce(toks, ["word"], "received_at", WINDOW, {"cnt": F.sum("one")})


# ---------------------------------------------------------------- sinks

def word_count_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts written as ``(word,n)`` text lines to a new folder, read back."""
    out = new_job_folder(spark, "word-count-text")
    counts = running_word_counts(spark, folder)
    write_text(counts.select(format_paren_pair("word", "cnt").alias("value")), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def word_count_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts written as headerless ``word,n`` lines to a new folder, read back."""
    out = new_job_folder(spark, "word-count-csv")
    write_csv(running_word_counts(spark, folder).select("word", "cnt"), out)
    return read_csv(spark, out, "word string, cnt bigint")


def word_count_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts written into one folder per receive minute in Asia/Shanghai, read back."""
    out = new_job_folder(spark, "word-count-buckets")
    counts = with_time_bucket(running_word_counts(spark, folder), "received_at", BUCKET_ZONE, BUCKET_PATTERN)
    write_time_buckets(counts.select("word", "cnt", "bucket"), out, max_records_per_file=ROWS_PER_PART_FILE)
    return read_time_buckets(spark, out, "word string, cnt bigint").select("bucket", "word", "cnt")


def windowed_counts_to_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """10-second window counts written into minute folders of the window start, read back."""
    out = new_job_folder(spark, "window-count-buckets")
    counts = with_time_bucket(tumbling_word_count(spark, folder), "window_start", BUCKET_ZONE, BUCKET_PATTERN)
    write_time_buckets(counts.select("word", "window_start", "cnt", "bucket"), out,
                       max_records_per_file=ROWS_PER_PART_FILE)
    return read_time_buckets(spark, out, "word string, window_start timestamp, cnt bigint").select(
        "bucket", "word", "window_start", "cnt")


def published_counts(totals: DataFrame, word: str = "word", total: str = "cnt") -> DataFrame:
    """The distinct ``(word, n)`` pairs a running count publishes: n = 1 .. the word's total.

    Publishing is at-least-once, so a topic's content is judged as a set; the
    set of a running count's pairs depends only on each word's total, so it is
    generated from the totals (one small aggregate, no ordering shuffle).
    """
    return totals.select(word, F.explode(F.sequence(F.lit(1).cast("long"), F.col(total))).alias(total))


def word_count_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts as keyless ``word->n`` messages: the distinct values published."""
    pairs, log = published_counts(word_totals(spark, folder)), new_job_folder(spark, "word-count-values")
    publish(value_messages(pairs, format_arrow_pair("word", "cnt")), log)
    return read_messages(spark, log).select(F.col("value").cast("string").alias("value"))


def word_count_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts as keyed messages (word, count text) for the per-record topic."""
    pairs, log = published_counts(word_totals(spark, folder)), new_job_folder(spark, "word-count-records")
    publish(keyed_messages(pairs, "word", "cnt", F.lit(COUNTS_TOPIC)), log)
    return read_messages(spark, log).select("key", "value", "topic")


def windowed_counts_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """10-second window counts as messages keyed by the window start in ISO-8601 UTC."""
    counts = tumbling_word_count(spark, folder)
    return keyed_messages(counts, iso_utc_text("window_start"), format_arrow_pair("word", "cnt")).distinct()


# ---------------------------------------------------------------- reference SQL

_TOKENS_SQL = """
WITH l AS (
  SELECT line_id, any_value(received_at) AS received_at, any_value(sent_at) AS sent_at,
         any_value(value) AS value
  FROM socket_lines GROUP BY line_id),
s AS (SELECT *, regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+$', '') AS stripped FROM l),
a AS (
  SELECT line_id, received_at, sent_at,
         CASE WHEN value = '' THEN ['']
              WHEN stripped = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(stripped, '[ \\t\\n\\x0B\\f\\r]{sep}') END AS toks
  FROM s),
t AS (
  SELECT line_id, received_at, sent_at, unnest(toks) AS word,
         CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos
  FROM a)
"""

TOKENS_RUNS_SQL = _TOKENS_SQL.replace("{sep}", "+")
TOKENS_SINGLE_SQL = _TOKENS_SQL.replace("{sep}", "")

TOKENIZE_RUNS_SQL = TOKENS_RUNS_SQL + "SELECT line_id, pos, word AS token FROM t"
TOKENIZE_SINGLE_SQL = TOKENS_SINGLE_SQL + "SELECT line_id, pos, word AS token FROM t"
UNIT_WEIGHT_PAIRS_SQL = TOKENS_RUNS_SQL + "SELECT line_id, pos, word, CAST(1 AS BIGINT) AS cnt FROM t"
WORD_TOTALS_SQL = TOKENS_RUNS_SQL + "SELECT word, count(*) AS cnt FROM t GROUP BY word"
FORMAT_PAIRS_SQL = TOKENS_RUNS_SQL + "SELECT word || '->' || CAST(count(*) AS VARCHAR) AS value FROM t GROUP BY word"

_RUNNING = ("SELECT word, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS cnt, "
            "received_at, line_id, pos FROM t")
RUNNING_WORD_COUNT_SQL = TOKENS_RUNS_SQL + f"SELECT word, cnt FROM ({_RUNNING})"
RUNNING_WORD_COUNT_SINGLE_SQL = TOKENS_SINGLE_SQL + f"SELECT word, cnt FROM ({_RUNNING})"
COUNT_TRIGGER_WORD_COUNT_SQL = TOKENS_RUNS_SQL + f"SELECT word, cnt FROM ({_RUNNING}) WHERE cnt % 3 = 0"
BUFFERED_SINK_WORD_COUNT_SQL = TOKENS_RUNS_SQL + f"""
, r AS ({_RUNNING}),
n AS (SELECT *, row_number() OVER (ORDER BY received_at, line_id, pos) - 1 AS k,
             count(*) OVER () AS total FROM r)
SELECT CAST(k // 3 AS BIGINT) AS batch_no, word, cnt FROM n WHERE k < (total // 3) * 3
"""
TTL_STATE_WORD_COUNT_SQL = TOKENS_SINGLE_SQL + """
, g AS (SELECT *, CASE WHEN lag(epoch_us(received_at)) OVER w IS NULL
                         OR epoch_us(received_at) - lag(epoch_us(received_at)) OVER w >= 5000000
                       THEN 1 ELSE 0 END AS starts
        FROM t WINDOW w AS (PARTITION BY word ORDER BY received_at, line_id, pos)),
sg AS (SELECT *, sum(starts) OVER (PARTITION BY word ORDER BY received_at, line_id, pos) AS seg FROM g)
SELECT word, row_number() OVER (PARTITION BY word, seg ORDER BY received_at, line_id, pos) AS cnt, received_at
FROM sg
"""
WORD_COUNT_TEXT_SINK_SQL = TOKENS_RUNS_SQL + f"SELECT '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM ({_RUNNING})"
WORD_COUNT_TIME_BUCKETS_SQL = TOKENS_RUNS_SQL + f"""
SELECT strftime(CAST(received_at AS TIMESTAMP) + INTERVAL 8 HOUR, '%Y-%m-%d-%H:%M') AS bucket, word, cnt
FROM ({_RUNNING})
"""
WORD_COUNT_TOPIC_VALUES_SQL = TOKENS_RUNS_SQL + f"SELECT DISTINCT word || '->' || CAST(cnt AS VARCHAR) AS value FROM ({_RUNNING})"
WORD_COUNT_TOPIC_RECORDS_SQL = TOKENS_RUNS_SQL + f"""
SELECT DISTINCT encode(word) AS key, encode(CAST(cnt AS VARCHAR)) AS value, 'word-counts' AS topic FROM ({_RUNNING})
"""

_TUMBLE = """
SELECT word, make_timestamp(({t} // 10000000) * 10000000) AS window_start,
       make_timestamp(({t} // 10000000) * 10000000 + 10000000) AS window_end, count(*) AS cnt
FROM t {where} GROUP BY ALL
"""
TUMBLING_WORD_COUNT_SQL = TOKENS_RUNS_SQL + _TUMBLE.format(t="epoch_us(received_at)", where="")
SENT_TIME_TUMBLING_WORD_COUNT_SQL = TOKENS_RUNS_SQL + _TUMBLE.format(t="epoch_us(sent_at)",
                                                                     where="WHERE sent_at IS NOT NULL")
TOP_WORDS_PER_MINUTE_SQL = TOKENS_RUNS_SQL + """
, m AS (SELECT word, make_timestamp((epoch_us(received_at) // 60000000) * 60000000) AS minute_start, count(*) AS cnt
        FROM t GROUP BY ALL),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY minute_start ORDER BY cnt DESC, encode(word)) AS INT) AS place FROM m)
SELECT minute_start, place, word, cnt FROM p WHERE place <= 10
"""
SLIDING_WORD_COUNT_SQL = TOKENS_RUNS_SQL + """
, x AS (SELECT word, (epoch_us(received_at) // 5000000) * 5000000 - k * 5000000 AS s
        FROM t, (SELECT unnest([0, 1]) AS k))
SELECT word, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS cnt
FROM x GROUP BY ALL
"""
WINDOWED_COUNTS_TO_TIME_BUCKETS_SQL = TOKENS_RUNS_SQL + """
, w AS (SELECT word, (epoch_us(received_at) // 10000000) * 10000000 AS s, count(*) AS cnt FROM t GROUP BY ALL)
SELECT strftime(make_timestamp(s) + INTERVAL 8 HOUR, '%Y-%m-%d-%H:%M') AS bucket, word,
       make_timestamp(s) AS window_start, cnt FROM w
"""
WINDOWED_COUNTS_TO_TOPIC_SQL = TOKENS_RUNS_SQL + """
, w AS (SELECT word, (epoch_us(received_at) // 10000000) * 10000000 AS s, count(*) AS cnt FROM t GROUP BY ALL)
SELECT DISTINCT encode(strftime(make_timestamp(s), '%Y-%m-%dT%H:%M:%SZ')) AS key,
       encode(word || '->' || CAST(cnt AS VARCHAR)) AS value FROM w
"""

_SESSION = """
, sa AS (SELECT word, line_id, pos, epoch_us(received_at) AS ts, epoch_us(received_at) + {gap} AS e FROM t),
sb AS (SELECT *, CASE WHEN ts <= max(e) OVER (PARTITION BY word ORDER BY ts, line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens FROM sa),
sc AS (SELECT *, sum(opens) OVER (PARTITION BY word ORDER BY ts, line_id, pos) AS sid FROM sb)
SELECT word, make_timestamp(min(ts)) AS session_start, make_timestamp(max(e)) AS session_end, count(*) AS cnt
FROM sc GROUP BY word, sid
"""
SESSION_WORD_COUNT_SQL = TOKENS_RUNS_SQL + _SESSION.format(gap="10000000")
DYNAMIC_SESSION_WORD_COUNT_SQL = TOKENS_RUNS_SQL + _SESSION.format(
    gap="CASE WHEN contains(word, 'a') THEN 5000000 ELSE 1000000 END")
