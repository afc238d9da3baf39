"""Rating events of the application log, read as a table (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.realtime import recent_ratings
from cinerank.plans.sqlparts import EVENTS_CTE
from cinerank.session import store_path
from cinerank.sources import messages
from cinerank.sources.store import publish
from cinerank.sources.tables import Tables


def run_parse_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating events of the application log, one per marker line that parses."""
    return messages.rating_events(Tables(spark, tables_dir).app_log)


PARSE_RATING_EVENTS_SQL = f"WITH {EVENTS_CTE} SELECT * FROM events"


def run_bad_rating_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of marker lines whose payload does not parse; written beside the events."""
    msgs = messages.extract_rating_messages(Tables(spark, tables_dir).app_log)
    return publish(spark, messages.bad_rating_messages(msgs), store_path(spark, "bad_rating_messages"),
                   sort_by=["seq"])


BAD_RATING_MESSAGES_SQL = f"WITH {EVENTS_CTE} SELECT seq, message FROM mp_ok WHERE NOT ok"


def run_recent_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 21 latest rating events by arrival, newest first."""
    return recent_ratings(messages.rating_events(Tables(spark, tables_dir).app_log), n=21)


RECENT_RATINGS_SQL = f"""
WITH {EVENTS_CTE},
r AS (SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS pos, mid, score, seq FROM events)
SELECT uid, pos::INT AS pos, mid, score, seq FROM r WHERE pos <= 21
"""
