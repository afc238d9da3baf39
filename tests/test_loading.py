import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinerank.plans import loading as ld
from cinerank.plans import log_events as le
from cinerank.session import store_path
from cinerank.sources import messages
from cinerank.sources.store import publish, write_table
from cinerank.sources.tables import read_table
from tests.compare import assert_same_rows, duck

CASES = [
    (ld.run_parse_film_lines, ld.PARSE_FILM_LINES_SQL),
    (ld.run_parse_rating_lines, ld.PARSE_RATING_LINES_SQL),
    (ld.run_parse_tag_lines, ld.PARSE_TAG_LINES_SQL),
    (ld.run_rejected_delivery_lines, ld.REJECTED_DELIVERY_LINES_SQL),
    (ld.run_data_load_job, ld.DATA_LOAD_JOB_SQL),
    (ld.run_export_search_documents, ld.EXPORT_SEARCH_DOCUMENTS_SQL),
    (ld.run_store_round_trip, ld.STORE_ROUND_TRIP_SQL),
    (ld.run_merge_catalogue_delivery, ld.MERGE_CATALOGUE_DELIVERY_SQL),
    (ld.run_append_rating_delivery, ld.APPEND_RATING_DELIVERY_SQL),
    (le.run_parse_rating_events, le.PARSE_RATING_EVENTS_SQL),
    (le.run_bad_rating_messages, le.BAD_RATING_MESSAGES_SQL),
    (le.run_recent_ratings, le.RECENT_RATINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(folder), sql)


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, 1)), "line_no bigint, value string")


def test_marker_after_clock_time(spark):
    # made-up log lines for the test
    logs = spark.createDataFrame(
        [(1, "12:30:01 INFO MOVIE_RATING_PREFIX: 12|7|4.5|1454284799 :trailer"),
         (2, "INFO [web-1] detail uid=3 took=2ms"),
         (3, "WARN MOVIE_RATING_PREFIX:12|7|x|1"),
         (4, "MOVIE_RATING_PREFIX:5|6|3")], "seq bigint, value string")
    ev = [tuple(r) for r in messages.rating_events(logs).collect()]
    assert ev == [(1, 12, 7, 4.5, 1454284799)]
    bad = sorted(tuple(r) for r in messages.bad_rating_messages(messages.extract_rating_messages(logs)).collect())
    assert bad == [(3, "12|7|x|1"), (4, "5|6|3")]


def test_append_is_idempotent(spark, sf001):
    first = ld.run_append_rating_delivery(spark, sf001).count()
    again = ld.run_append_rating_delivery(spark, sf001).count()
    assert first == again


def test_export_replaces_corpus(spark, sf001, sf0001):
    ld.run_export_search_documents(spark, sf001)
    small = ld.run_export_search_documents(spark, sf0001)
    assert small.count() == small.select("mid").distinct().count()
    con = duck(sf0001)
    assert small.count() == con.execute("SELECT count(DISTINCT mid) FROM films").fetchone()[0]


def film_line(mid, name):
    return f"{mid}^{name}^^98 minutes^May 2, 2003^2002^English^Drama^A. Lee^C. Diaz\n"


def test_delivery_loads_from_text_files(spark, tmp_path):
    (tmp_path / "films.txt").write_text(film_line(7, "Harbor Lights") + film_line(7, "Harbor Lights II") + "short^line\n")
    (tmp_path / "ratings.txt").write_text("1,7,4.5,1454284799\n1,7,x,1454284799\n")
    (tmp_path / "tags.txt").write_text("1,7,slow burn,1454284799\n2,7,calm,1454284799\n")
    docs = ld.run_file_load_job(spark, *[str(tmp_path / f"{x}.txt") for x in ("films", "ratings", "tags")]).collect()
    assert [(r.mid, r.name, r.tags) for r in docs] == [(7, "Harbor Lights II", "calm|slow burn")]
    assert read_table(spark, store_path(spark, "load/ratings")).count() == 1
    assert read_table(spark, store_path(spark, "load/rejected_lines")).count() == 2


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(PySparkException):
        write_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id")), path)
    assert read_table(spark, path).count() == 3
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5


def test_a_result_read_late_survives_the_next_snapshot(spark, tmp_path):
    path = str(tmp_path / "t")
    first = publish(spark, spark.range(3), path)
    publish(spark, spark.range(5), path)
    assert first.count() == 3
    assert read_table(spark, path).count() == 5
