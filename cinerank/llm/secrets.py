"""Secret scan with corpus-wide ownership, in DataFrame functions only.

Patterns find candidates in every text.  The same candidate value is then counted over the whole
corpus: a value that many owners have in different texts is a copied example, while one that a
single owner or two have, or that stands in copies of one text only, looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import stored

#: Kind, pattern, the group that holds the value, and the value's least length.
BASE_PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Long mixed runs of letters and digits that no known format explains; reported only when owner-specific.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[a-z_-]*[A-Z0-9])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{24,}",
          0, 24)
MAX_OWNERS = 2


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``rank`` of the kind, ``kind``, ``end`` and the
    value's ``hash``.  Positions are code points: what stands between matches and their own lengths add up."""
    regex = F.lit(pattern)
    found = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(group))
    gaps = F.split(text, pattern, -1)
    rank = [k[0] for k in [*BASE_PATTERNS, OPAQUE]].index(kind)
    empty = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,hash:bigint>>)")

    def step(acc: Column, i: Column) -> Column:
        start = acc["at"] + F.char_length(F.get(gaps, i))
        end = start + F.char_length(F.get(found, i))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(F.get(values, i)).alias("hash"))
        keep = F.char_length(F.get(values, i)) >= least
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    walked = F.aggregate(F.sequence(F.lit(0), F.size(found) - 1),
                         F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, regex), walked).otherwise(empty)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``owner`` (its source), ``work`` (a digest of its text), ``base`` and
    ``opaque`` candidate spans."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[matches(F.col("text"), *p) for p in BASE_PATTERNS])
    return docs.select("doc_id", F.col("source").alias("owner"), text.alias("text")).select(
        "doc_id", "owner", F.xxhash64("text").alias("work"), F.array_sort(base).alias("base"),
        matches(F.col("text"), *OPAQUE).alias("opaque"))


def ownership(candidates: DataFrame) -> DataFrame:
    """How widely each candidate value is spread: ``hash``, ``owners`` and ``works`` (different texts) that have it.

    A missing owner counts as one owner.  Values are first reduced to one row per owner and text."""
    spread = candidates.select(F.coalesce("owner", F.lit("")).alias("owner"), "work",
                               F.explode(F.concat("base", "opaque")).alias("span")).select(
        F.col("span.hash").alias("hash"), "owner", "work").distinct()
    return spread.groupBy("hash").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("work").alias("works"))


def scan_secrets(docs: DataFrame, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets of every text, with each value judged by who else has it.

    Returns one row per row of ``docs``: ``doc_id``, ``base`` (all spans of the known formats),
    ``added`` (opaque runs that aren't widely copied), and among all these ``n_live`` owner-specific and
    ``n_copied`` widely copied values: those that more than ``max_owners`` owners have, in more than one
    text.  A null text has no spans.
    """
    found = stored(find_candidates(docs), "secret-candidates")
    spans = found.filter(F.size("base") + F.size("opaque") > 0).select(
        "doc_id", "work", F.explode(F.array_distinct(F.concat("base", "opaque"))).alias("span")).distinct()
    spread = stored(ownership(found), "secret-owners")
    judged = spans.withColumn("hash", F.col("span.hash")).join(spread, "hash")
    own = (F.col("owners") <= max_owners) | (F.col("works") <= 1)
    verdicts = judged.groupBy("doc_id", "work").agg(
        F.collect_list(F.when(own & (F.col("span.kind") == OPAQUE[0]), F.col("span"))).alias("added"),
        F.count_if(own).alias("n_live"),
        F.count_if(~own & (F.col("span.kind") != OPAQUE[0])).alias("n_copied"))
    left, right = found.alias("f"), verdicts.alias("v")
    return left.join(right, F.col("f.doc_id").eqNullSafe(F.col("v.doc_id")) & (F.col("f.work") == F.col("v.work")),
                     "left").select(
        "f.doc_id", "f.base", F.coalesce("v.added", F.slice("f.base", 1, 0)).alias("added"),
        F.coalesce("v.n_live", F.lit(0)).alias("n_live"), F.coalesce("v.n_copied", F.lit(0)).alias("n_copied"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
