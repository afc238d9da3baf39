"""Rating events carried in application log lines.

A rating line holds ``MOVIE_RATING_PREFIX:uid|mid|score|timestamp`` anywhere in
its text, often after a clock time and a level word.  The payload is the text
after the first marker up to the next ``:`` (or the end), trimmed of characters
U+0000 to U+0020.  These are stateless column expressions, so the same
functions serve batch reads of the log and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import field, parse_decimal, parse_long, trim_controls

RATING_MARKER = "MOVIE_RATING_PREFIX:"


def rating_payload(value: Column, marker: str = RATING_MARKER) -> Column:
    """Trimmed text after the first ``marker`` up to the next colon."""
    after = F.substring(value, F.instr(value, marker) + len(marker), 2 ** 31 - 1)
    return trim_controls(F.substring_index(after, ":", 1))


def extract_rating_messages(logs: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Log lines carrying the marker -> (seq, message)."""
    return (logs.filter(F.col("value").contains(marker))
            .select("seq", rating_payload(F.col("value"), marker).alias("message")))


def _typed_payloads(messages: DataFrame) -> DataFrame:
    """(seq, message) with the payload's fields typed once and ``_ok`` saying whether it parses."""
    p = F.split(F.col("message"), "\\|", -1)
    df = messages.select("seq", "message", p.alias("_p"))
    q = F.col("_p")
    typed = df.select("seq", "message", F.size(q).alias("_n"), parse_long(field(q, 0)).alias("uid"),
                      parse_long(field(q, 1)).alias("mid"), parse_decimal(field(q, 2)).alias("score"),
                      parse_long(field(q, 3)).alias("timestamp"))
    ok = ((F.col("_n") >= 4) & F.col("uid").isNotNull() & F.col("mid").isNotNull()
          & F.col("score").isNotNull() & F.col("timestamp").isNotNull())
    return typed.withColumn("_ok", ok)


def parse_rating_events(messages: DataFrame) -> DataFrame:
    """(seq, message) -> typed events (seq, uid, mid, score, timestamp); bad payloads dropped."""
    return _typed_payloads(messages).filter("_ok").select("seq", "uid", "mid", "score", "timestamp")


def bad_rating_messages(messages: DataFrame) -> DataFrame:
    """(seq, message) rows whose payload does not parse into an event."""
    return _typed_payloads(messages).filter(~F.col("_ok")).select("seq", "message")


def rating_events(logs: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Log lines -> typed rating events; each line keeps its arrival number ``seq``."""
    return parse_rating_events(extract_rating_messages(logs, marker))
