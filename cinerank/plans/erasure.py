"""Erasing users who asked for it from everything that the library stores about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.text import parse_long, trim_controls
from cinerank.plans.models import model_home, store_model, stored_model
from cinerank.plans.sqlparts import TRIM, is_long
from cinerank.plans.statistics import run_statistics_job
from cinerank.session import store_path, tables_home
from cinerank.sources.messages import RATING_MARKER, rating_payload
from cinerank.sources.store import publish
from cinerank.sources.tables import Tables, read_table
from cinerank.sources.versions import current_version, write_version

# Published lists with one row per user.
USER_LISTS = ("user_recs", "explained_recs", "served_lists")
# What jobs keep per user for the tables of one folder: its home in the store, and the table there.
JOB_TABLES = (("also_liked", "likes"), ("explained_recs", "recs"), ("new_users", "lists"))


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct ``uid`` of request lines (value): the text before the first comma, where it is a 64-bit integer."""
    uid = parse_long(trim_controls(F.substring_index("value", ",", 1)))
    return requests.select(uid.alias("uid")).filter("uid IS NOT NULL").distinct()


def log_line_user(value: Column) -> Column:
    """The user that a log line is about: the one a rating message starts with, readable or not otherwise; in other lines
    the digits right after the first ``uid=``.  Null where there is none."""
    rated = parse_long(trim_controls(F.substring_index(rating_payload(value), "|", 1)))
    after = F.substring(value, F.instr(value, "uid=") + 4, 2 ** 31 - 1)
    named = F.when(value.contains("uid="), parse_long(F.regexp_extract(after, "^[0-9]+", 0)))
    return F.when(value.contains(RATING_MARKER), rated).otherwise(named)


def fingerprint(tables: dict[str, DataFrame]) -> str:
    """A text that changes when rows of the tables do, whatever their order."""
    parts = []
    for name, df in tables.items():
        found = df.agg(F.count(F.lit(1)).alias("n"), *[
            F.sum(F.xxhash64(F.lit(seed), *df.columns).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)]).first()
        parts.append(f"{name}:{found.n}:{found.h1}:{found.h2}")
    return " ".join(parts)


def without_users(spark: SparkSession, path: str, users: DataFrame) -> None:
    """Publishes a table of per-user rows anew without ``users``, if it exists and has any of them."""
    if current_version(spark, path):
        rows = read_table(spark, path)
        if not rows.join(users, "uid", "left_semi").isEmpty():
            publish(spark, rows.join(users, "uid", "left_anti"), path, sort_by=["uid"])


def erase_from_lists(spark: SparkSession, tables_dir: str, users: DataFrame) -> None:
    """Takes ``users`` out of the published lists and of the factor model in use."""
    kept_by_jobs = [f"{tables_home(spark, home, tables_dir)}/{name}" for home, name in JOB_TABLES]
    for path in [*(store_path(spark, name) for name in USER_LISTS), *kept_by_jobs]:
        without_users(spark, path, users)
    path = store_path(spark, "new_film_users")
    if current_version(spark, path):
        films = read_table(spark, path)
        told = films.select("mid", F.explode("users").alias("u")).select("mid", "u.uid", "u")
        if not told.join(users, "uid", "left_semi").isEmpty():
            kept = told.join(users, "uid", "left_anti").groupBy("mid").agg(
                F.sort_array(F.collect_list(F.struct((-F.col("u.score")).alias("last"), "u"))).alias("kept"))
            publish(spark, films.join(kept, "mid", "left").select(
                "mid", "features", F.coalesce("kept.u", F.filter("users", lambda u: F.lit(False))).alias("users")), path, sort_by=["mid"])
    if current_version(spark, model_home(spark, tables_dir)):
        known, items = stored_model(spark, tables_dir)
        gone = users.withColumnRenamed("uid", "id")
        if not known.join(gone, "id", "left_semi").isEmpty():
            store_model(spark, tables_dir, known.join(gone, "id", "left_anti"), items)


def run_user_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erases the users named at the start of the ``tag_lines`` from ratings, tags, user factors and the application log.

    The remaining rows are stored as one version under ``erased`` in the store: a whole tables folder, on which other jobs
    can run, from which the statistics are published anew.  Users also leave the published lists and the model in use.
    Another run with the same tables and requests stores nothing.  Returns what was erased, a row for each request:
    (uid, ratings, tags, log_lines, had_vector)."""
    t, home = Tables(spark, tables_dir), tables_home(spark, "erased", tables_dir)
    users = publish(spark, requested_users(t.tag_lines), f"{home}/requests")
    log = t.app_log.withColumn("uid", log_line_user(F.col("value")))
    tables = {"film_ratings": t.film_ratings, "film_tags": t.film_tags, "app_log": log,
              "user_factors": t.user_factors.withColumnRenamed("id", "uid")}

    report = users
    for name, column in (("film_ratings", "ratings"), ("film_tags", "tags"), ("app_log", "log_lines"), ("user_factors", "vectors")):
        report = report.join(tables[name].groupBy("uid").agg(F.count(F.lit(1)).alias(column)), "uid", "left")
    report = report.fillna(0).select("uid", "ratings", "tags", "log_lines", (F.col("vectors") > 0).alias("had_vector"))

    state = fingerprint(tables | {"films": t.films, "requests": users})
    current = current_version(spark, f"{home}/tables")
    if current is None or read_table(spark, f"{current}/state", versions=False).first().state != state:
        def write(folder: str) -> None:
            for name, df in tables.items():
                kept = df.join(users, "uid", "left_anti").withColumnRenamed("uid", "id" if name == "user_factors" else "uid")
                kept.select(t.table(name).columns).write.parquet(f"{folder}/{name}.parquet")
            t.films.write.parquet(f"{folder}/films.parquet")
            spark.createDataFrame([(state,)], "state string").write.parquet(f"{folder}/state")

        run_statistics_job(spark, write_version(spark, f"{home}/tables", write))
    erase_from_lists(spark, tables_dir, users)
    return publish(spark, report, f"{home}/report", sort_by=["uid"])


_RATED = TRIM.format(x="split_part(split_part(substr(value, instr(value, 'MOVIE_RATING_PREFIX:') + 20), ':', 1), '|', 1)")
_NAMED = "regexp_extract(substr(value, instr(value, 'uid=') + 4), '^[0-9]+')"
USER_ERASURE_SQL = f"""
WITH lines AS (SELECT {TRIM.format(x="split_part(value, ',', 1)")} AS u FROM tag_lines),
users AS (SELECT DISTINCT u::BIGINT AS uid FROM lines WHERE {is_long("u")}),
named AS (SELECT CASE WHEN contains(value, 'MOVIE_RATING_PREFIX:') THEN {_RATED} WHEN contains(value, 'uid=') THEN {_NAMED} END AS u FROM app_log),
log AS (SELECT try_cast(u AS BIGINT) AS uid FROM named WHERE {is_long("u")})
SELECT uid, (SELECT count(*) FROM film_ratings r WHERE r.uid = users.uid) AS ratings, (SELECT count(*) FROM film_tags t WHERE t.uid = users.uid) AS tags,
       (SELECT count(*) FROM log WHERE log.uid = users.uid) AS log_lines, uid IN (SELECT id FROM user_factors) AS had_vector
FROM users
"""
