"""DuckDB expressions shared by the reference SQL of the jobs."""

from cinerank.operators.stats import GENRE_LABELS

TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def trimmed(parts: str, i: int) -> str:
    return TRIM.format(x=f"{parts}[{i}]")


def is_long(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def is_decimal(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"


FILM_FIELDS = ["mid", "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "director"]

# Valid delivered film lines, typed: (line_no, mid, name, ..., director).
FILM_LINES_CTE = (
    "fl AS (SELECT line_no, string_split(value, '^') AS p FROM film_lines),\n"
    "valid_films AS (SELECT line_no, " + trimmed("p", 1) + "::BIGINT AS mid, "
    + ", ".join(f"{trimmed('p', i + 1)} AS {c}" for i, c in enumerate(FILM_FIELDS) if i > 0)
    + f" FROM fl WHERE len(p) >= 10 AND {is_long(trimmed('p', 1))})"
)

RATING_LINES_CTE = (
    "rl AS (SELECT line_no, string_split(value, ',') AS p FROM rating_lines),\n"
    f"valid_ratings AS (SELECT line_no, {trimmed('p', 1)}::BIGINT AS uid, {trimmed('p', 2)}::BIGINT AS mid, "
    f"{trimmed('p', 3)}::DOUBLE AS score, {trimmed('p', 4)}::BIGINT AS \"timestamp\" FROM rl "
    f"WHERE len(p) >= 4 AND {is_long(trimmed('p', 1))} AND {is_long(trimmed('p', 2))} "
    f"AND {is_decimal(trimmed('p', 3))} AND {is_long(trimmed('p', 4))})"
)

TAG_LINES_CTE = (
    "tl AS (SELECT line_no, string_split(value, ',') AS p FROM tag_lines),\n"
    f"valid_tags AS (SELECT line_no, {trimmed('p', 1)}::BIGINT AS uid, {trimmed('p', 2)}::BIGINT AS mid, "
    f"{trimmed('p', 3)} AS tag, {trimmed('p', 4)}::BIGINT AS \"timestamp\" FROM tl "
    f"WHERE len(p) >= 4 AND {is_long(trimmed('p', 1))} AND {is_long(trimmed('p', 2))} "
    f"AND {is_long(trimmed('p', 4))})"
)

# Rating events of the application log: (seq, uid, mid, score, timestamp), and the
# marker lines with their trimmed payload (seq, message, p).
EVENTS_CTE = (
    "msgs AS (SELECT seq, " + TRIM.format(
        x="split_part(substr(value, instr(value, 'MOVIE_RATING_PREFIX:') + 20), ':', 1)")
    + " AS message FROM app_log WHERE contains(value, 'MOVIE_RATING_PREFIX:')),\n"
    "mp AS (SELECT seq, message, string_split(message, '|') AS p FROM msgs),\n"
    "mp_ok AS (SELECT *, len(p) >= 4 AND " + is_long(trimmed("p", 1)) + " AND " + is_long(trimmed("p", 2))
    + " AND " + is_decimal(trimmed("p", 3)) + " AND " + is_long(trimmed("p", 4)) + " AS ok FROM mp),\n"
    f"events AS (SELECT seq, {trimmed('p', 1)}::BIGINT AS uid, {trimmed('p', 2)}::BIGINT AS mid, "
    f"{trimmed('p', 3)}::DOUBLE AS score, {trimmed('p', 4)}::BIGINT AS \"timestamp\" FROM mp_ok WHERE ok)"
)

# Ordered pairs of item_factors ids with cosine above 0.6: pairs(mid, rec_mid, score).
COSINE_PAIRS_CTE = """
v AS (SELECT id, features::DOUBLE[] AS f FROM item_factors
      WHERE NOT list_bool_or(list_transform(features::DOUBLE[], lambda x: isnan(x)))),
n AS (SELECT id, f, sqrt(list_sum(list_transform(f, lambda x: x * x))) AS nrm FROM v),
nz AS (SELECT * FROM n WHERE nrm > 0),
pairs AS (SELECT a.id AS mid, b.id AS rec_mid, list_dot_product(a.f, b.f) / (a.nrm * b.nrm) AS score
          FROM nz a JOIN nz b ON a.id <> b.id
          WHERE list_dot_product(a.f, b.f) / (a.nrm * b.nrm) > 0.6)
"""

# Genre labels matched by substring, ignoring case: film_labels(genres, mid).
LABELS_CTE = (
    "labels(label) AS (VALUES " + ", ".join(f"('{g}')" for g in GENRE_LABELS) + "),\n"
    "f AS (SELECT DISTINCT mid, genres FROM films),\n"
    "film_labels AS (SELECT label AS genres, f.mid FROM f JOIN labels ON contains(lower(f.genres), lower(label)))"
)
