"""Ranked search, near-duplicate groups and the filter audit against plain re-computations.  All texts are made up for the tests."""

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from cinerank.llm import filter_audit, jobs, minhash, ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, k=10):
    """(item, rank, doc, score) by scoring every document for every item."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = {d: Counter(pattern.findall((t or "").translate(LOWER))) for d, t in docs}
    n_docs = sum(bool(c) for c in terms.values())
    length = {d: sum(c.values()) for d, c in terms.items()}
    total, df = sum(length.values()), Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, held in terms.items():
            score = 0
            for t in set(pattern.findall((text or "").translate(LOWER))):
                if held[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    m = 10 + 90 * length[d] * n_docs // total
                    score += w * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * m))
            if score > 0:
                scores.append((-score, d))
        out += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_search_ranks_like_scoring_everything(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    want = ranked(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert rows_of(jobs.run_ranked_search(spark, sf0001).select("item_id", "rank", "doc_id", "score")) == want


def test_search_takes_rows_with_equal_ids_apart(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "fox"), (2, "hen")], "doc_id long, text string")
    queries = spark.createDataFrame([(9, "fox"), (9, "hen")], "item_id long, text string")
    got = [(r.item_id, r.doc_id) for r in ranked_search.search(docs, queries).collect()]
    assert sorted(got, key=str) == [(9, 1), (9, 1), (9, 2), (9, None)]


def groups_by_brute_force(texts, words, percent=80):
    sets = []
    for t in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets.append({tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return [(i, len(s), root(i), root(i) == i) for i, s in enumerate(sets)]


def test_near_duplicates_of_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    ids = [r.doc_id for r in docs]
    want = sorted((ids[i], n, ids[g], k) for i, n, g, k in groups_by_brute_force([r.text for r in docs], 4))
    assert rows_of(jobs.run_near_duplicates(spark, sf0001)) == want


def test_sketches_fill_and_estimate():
    rng = np.random.default_rng(1)
    sizes = [1, 2, 3, 50, 1000, 5000]
    pairs = []
    for n in sizes:
        both = rng.integers(0, 1 << 63, n + n // 4, dtype=np.uint64)
        pairs += [both[:n], both[n // 4:]]
    rows = minhash.sketches(pairs, 400)
    assert (rows != np.iinfo(np.uint64).max).all()
    for i, n in enumerate(sizes):
        true = (n - n // 4) / (n + n // 4)
        assert abs((rows[2 * i] == rows[2 * i + 1]).mean() - true) < 0.1


def audit_by_brute_force(docs, labels):
    """Runs the filters one after another in every order."""
    fails = {}
    for d, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[d] = {f for f, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)), any(e < d and (t or "") == text for e, t, _ in docs))) if failed}
    out, shapley = {}, Counter()
    parts = {p or "" for *_, p in docs}
    for part in parts:
        own = [d for d, _, p in docs if (p or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in fails[d]]
                left = [d for d in left if f not in fails[d]]
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in fails[d] for d in own) - len(gone), sum(fails[d] == {f} for d in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone))
                shapley[part, f] += len(gone)
    return sorted((*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items())


def test_filter_audit_equals_running_the_filters(spark, sf0001):
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    want = audit_by_brute_force([tuple(r) for r in docs.select("doc_id", "text", "source").collect()],
                                {r.doc_id: (r.quality, r.toxic) for r in labels.collect()})
    assert rows_of(jobs.run_filter_audit(spark, sf0001)) == want


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000])
def test_positional_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert filter_audit.positional_counts(words).tolist() == [int(((words >> np.uint32(b)) & 1).sum()) for b in range(32)]
