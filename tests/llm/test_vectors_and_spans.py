"""Clustering, vector codes and personal data against plain versions of themselves."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventscope.llm.clustering import CellBounds, cell_edges, cluster_vectors, nearest_centroid, to_cells
from eventscope.llm.personal import KINDS, estimate, personal_data
from eventscope.llm.vectorcodes import compress_vectors, nearest_entries
from eventscope.llm.wholevectors import LARGEST

EMBEDDINGS = "vec_id long, embedding array<float>, label int, row long, cells binary, cluster string, distance string"


def _embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3 if i else None, 7, None, "c", "d") for i, v in vectors], EMBEDDINGS)


def _vectors(n, dims, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.5, (5, dims))
    return [(i, [float(np.float32(x)) for x in centres[i % 5] + rng.normal(0, 0.2, dims)]) for i in range(n)]


BAD = [(900, None), (901, [0.5, None, 0.1, 0.1]), (902, [float("nan")] * 4), (903, [float("inf")] * 4), (904, [0.1] * 3)]


def _order():
    return F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)


def _plain_clusters(vectors, k, rounds):
    x = np.floor(np.array([v for _, v in vectors]) * 1024).astype(np.int64)
    first = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{vectors[i][0]}".encode()).hexdigest())[:k]
    centroids = x[first]
    away = lambda: ((x[:, None] - centroids[None]) ** 2).sum(2)
    for _ in range(rounds):
        own = away().argmin(1)
        centroids = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c]
                              for c in range(len(centroids))])
    return away().argmin(1), away().min(1), centroids


@pytest.mark.parametrize("n,k,rounds", [(120, 6, 4), (3, 8, 2), (40, 4, 0)])
def test_clusters_equal_plain_rounds(spark, n, k, rounds):
    vectors = _vectors(n, 4) + [(n + i, [0.25, 0.25, -0.25, 0.5]) for i in range(9)]
    rows, centroids = cluster_vectors(_embeddings(spark, vectors + BAD), _order(), k=k, rounds=rounds, dims=4)
    cluster, distance, expected = _plain_clusters(vectors, k, rounds)
    assert (centroids == expected).all()
    assert {r.vec_id: (r.cluster, r.distance) for r in rows.collect()} == {
        i: (int(c), int(d)) for (i, _), c, d in zip(vectors, cluster, distance)}


def test_no_vectors_give_no_clusters_and_no_codes(spark):
    rows, centroids = cluster_vectors(_embeddings(spark, BAD), _order(), dims=4)
    assert rows.count() == 0 and len(centroids) == 0
    assert compress_vectors(_embeddings(spark, BAD), parts=2, dims=4).rows.count() == 0


def test_vectors_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="no exact distances"):
        cluster_vectors(_embeddings(spark, [(1, [LARGEST * 1.0] * 4)]), _order(), dims=4)


def test_cells_only_decide_what_full_vectors_confirm():
    x = np.random.default_rng(1).integers(-600, 600, (4000, 8))
    x[0] = 50_000  # one far vector must not make all cells wide
    centroids = x[5:11] // 2
    cells = to_cells(x, cell_edges(x.min(0), x.max(0), x.mean(0), x.std(0)))
    found = CellBounds(cell_edges(x.min(0), x.max(0), x.mean(0), x.std(0)), centroids).nearest(cells)
    exact, _ = nearest_centroid(x, centroids)
    assert (found[found >= 0] == exact[found >= 0]).all()
    assert (found < 0).mean() < 0.3


@pytest.mark.parametrize("spread", [2, 20, 900])
def test_equal_average_search_finds_the_first_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    book, parts = rng.integers(-spread, spread, (50, 4)), rng.integers(-spread, spread, (2000, 4))
    away = ((parts[:, None] - book[None]) ** 2).sum(2)
    entry, distance = nearest_entries(parts, book)
    assert (entry == away.argmin(1)).all() and (distance == away.min(1)).all()


@pytest.mark.parametrize("n", [90, 5])
def test_codes_equal_plain_rounds(spark, n):
    vectors = _vectors(n, 4) + [(n + i, [0.1, 0.1, 0.1, 0.1]) for i in range(4)]
    rows, books = compress_vectors(_embeddings(spark, vectors + BAD), parts=2, entries=16, dims=4, carry=("label",))
    x = np.floor(np.array([v for _, v in vectors]) * 256).astype(np.int64).reshape(-1, 2, 2)
    plain = x[:16].transpose(1, 0, 2).copy()
    for done in range(3):
        away = [((x[:, p][:, None] - plain[p][None]) ** 2).sum(2) for p in range(2)]
        codes = np.stack([a.argmin(1) for a in away], 1)
        if done < 2:
            for p in range(2):
                for e in set(codes[:, p]):
                    plain[p, e] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    error = sum(a.min(1) for a in away)
    assert (books == plain).all()
    assert {r.vec_id: (tuple(r.codes), r.error) for r in rows.collect()} == {
        i: (tuple(c), int(e)) for (i, _), c, e in zip(vectors, codes.tolist(), error)}


PLAIN_RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _right(kind, found):
    digits = re.sub("[^0-9]", "", found)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15}[kind]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], "doc_id long, text string, kind string, row int")


# Invented scraps of text: addresses and numbers that belong to nobody, whole and broken.
SCRAPS = ["a@b.c", "_d@e.f.", "@", "1.2.3.4", ".", "5.6.7.256", "4111 1111-1111 1111", "4111111111111112", " ", "-", "\n",
          "+1 (310) 555-4510", "+", "(", "😀", "é", "\x01", "310-555-4510", "jane at example dot org", "x", "12", "0"]


def test_well_formed_spans_equal_plain_patterns(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices(SCRAPS, k=pick.randint(0, 14))) for _ in range(1500)] + [None, ""]
    found = {r.doc_id: r.spans for r in personal_data(_documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        plain = [(kind, m.start(), m.end()) for kind, rule in PLAIN_RULES.items()
                 for m in re.finditer(rule, text or "") if _right(kind, m.group())]
        assert [(s.kind, s.start, s.end) for s in found[i] if s.well_formed] == plain, text
        sure = [(s.start, s.end) for s in found[i] if s.well_formed]
        for s in found[i]:
            assert s.kind in KINDS
            assert s.well_formed or all(s.end <= a or b <= s.start for a, b in sure)


def test_classifier_adds_looser_forms_and_leaves_other_numbers(spark):
    known = [f"phone +1 (310) 555-{i:04d} or mail p{i}@example.com" for i in range(200)]
    texts = [*known, "call 310-555-4510 now", "write to jane at example dot org today", "order 1234567 of 2024-05-06"]
    last = [r.spans for r in personal_data(_documents(spark, texts)).orderBy("doc_id").collect()][-3:]
    assert [[(s.kind, s.found) for s in spans] for spans in last] == [
        [("phone", "310-555-4510")], [("email", "jane at example dot org")], []]


def test_long_texts_take_time_in_proportion(spark):
    texts = ["a" * 300_000 + " x@y.org", "1." * 60_000, "a@" + "b." * 100_000 + "c", "+1" + "." * 300_000]
    found = [len(r.spans) for r in personal_data(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [1, 15_000, 1, 0]


def test_votes_tell_which_labelers_err():
    # The first two labelers agree; the third votes at random.
    real = estimate([("card", (1, 1, v), 400) for v in (0, 1)] + [("card", (0, 0, v), 100) for v in (0, 1)])
    assert min(real[:2]) > 0.9 and max(real[2:]) < 0.1


def test_no_documents_give_no_spans(spark):
    assert personal_data(_documents(spark, ["x"]).limit(0)).count() == 0
