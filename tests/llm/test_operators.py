"""Each operator against a plain version of itself on small rows made up for the tests: nulls, empty
and long texts, repeated rows, ties, empty tables and extra columns whose names clash."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventscope.llm.components import connected_components
from eventscope.llm.contamination import common_subsequence, find_passages
from eventscope.llm.mixing import fit_lengths, mix_sources, source_targets
from eventscope.llm.neardup import near_duplicates
from eventscope.llm.neighbours import nearest_vectors
from eventscope.llm.quality import isotonic, score_quality, word_statistics
from eventscope.llm.repeats import remove_repeated_passages
from eventscope.llm.scoring import score_texts
from eventscope.llm.sharding import minimax_cuts, shard_by_size
from eventscope.llm.tokens import Transducer, count_tokens, read_vocabulary
from eventscope.llm.warc import page_records, read_archives, salvage, write_archives
from eventscope.llm.wordarrays import read_words

SCHEMA = "doc_id long, text string, source string, size long, code long, bucket int, slot string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randrange(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(40)]
    near = texts[3].split()
    near[5:6] = ["changed"]
    texts += [texts[3], texts[3].upper(), " ".join(near), texts[7] + "\n" + texts[8], None, "", " \t ", "one", "word " * 3000]
    rows = [(i * 3, t, rng.choice(["a", "b", None]), i, 1, 2, "x") for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[5], "a", 1, 1, 1, "y"), (6, "same id, other text", "b", 1, 1, 1, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_the_pattern():
    texts = [r[1] for r in made_up_rows()]
    found, codes = read_words(pa.array(texts)), {}
    for i, text in enumerate(texts):
        own = found.code[found.first[i] : found.first[i + 1]]
        assert len(own) == len(words(text))
        assert all(codes.setdefault(w, c) == c for w, c in zip(words(text), own))
    assert len(set(codes.values())) == len(codes)


def test_cuts_have_the_smallest_largest_part():
    def best(sizes, parts):
        if parts == 1 or len(sizes) <= 1:
            return sum(sizes)
        return min(max(sum(sizes[:i]), best(sizes[i:], parts - 1)) for i in range(1, len(sizes) + 1))

    rng = random.Random(1)
    for _ in range(60):
        sizes, parts = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))], rng.randrange(1, 5)
        starts = minimax_cuts(sizes, parts)
        assert starts[0] == 0 and len(starts) <= parts
        assert max(sum(sizes[a:b]) for a, b in zip(starts, [*starts[1:], len(sizes)])) == best(sizes, parts)


def test_shards_keep_equal_texts_together_and_number_slots(docs, none):
    rows = shard_by_size(docs, 5).collect()
    assert len(rows) == docs.count() and shard_by_size(none, 5).count() == 0
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    sizes = {(r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in docs.collect()}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == sizes


def test_targets_share_what_is_over():
    targets = source_targets({"b": 10, "a": 100, None: 100}, lambda i: (1, 5, 1)[i], 1.0, 2)
    assert targets == {"b": 20.0, "a": 95.0, None: 95.0}


def test_lengths_fit_the_budget_exactly():
    taken = fit_lengths(np.array([7, 11, 400]), np.array([50, 50, 3]), 1234)
    assert (taken * [7, 11, 400]).sum() == 1234 and (taken <= [50, 50, 3]).all()
    assert fit_lengths(np.array([10]), np.array([2]), 9).tolist() == [0]


def test_mix_meets_targets_and_repeats_itself(docs, none):
    mixed = mix_sources(docs, lambda i: i + 1, share=1.0)
    rows = mixed.collect()
    assert len(rows) == docs.count() and mix_sources(none, lambda i: 1).count() == 0
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    again = mix_sources(docs.repartition(7), lambda i: i + 1, share=1.0).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_isotonic_pools_what_falls():
    at, value = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]), np.ones(4))
    assert value.tolist() == [0.0, 0.5, 1.0] and at.tolist() == [1.0, 2.5, 4.0]


def test_statistics_depend_on_the_text_alone():
    texts = ["one two three", "BAD BAD BAD BAD " + "good " * 30, None, "", "LOUD !!! text", "word " * 50]
    together = word_statistics(read_words(pa.array(texts)))
    alone = [word_statistics(read_words(pa.array([t], pa.string())))[0] for t in texts]
    assert np.allclose(together, alone)


def test_quality_is_right_on_held_out_labels(spark, sf001, docs, none):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(documents, labels, ~held).join(labels, "doc_id").where(held)
    right = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right >= 0.95
    assert score_quality(docs, labels, F.lit(True)).count() == docs.count()
    assert {r.score for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert score_quality(none, labels, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_the_library(docs, none, model_file, monkeypatch):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    count = lambda t: len(library.encode(t or ""))
    assert {(r.doc_id, r.n_tokens) for r in count_tokens(docs, model_file).collect()} == {(r.doc_id, count(r.text)) for r in docs.collect()}
    assert count_tokens(none, model_file).count() == 0
    rng, transducer = random.Random(2), Transducer(read_vocabulary(model_file))
    parts = ["a", " ", "  ", "the", "é", "\n", "▁", "日本", "<s>", "ing", "\x00", "😀", "1"]
    for chunk in (1, 5, 1 << 16):
        monkeypatch.setattr("eventscope.llm.tokens.CHUNK", chunk)
        for _ in range(400):
            text = "".join(rng.choices(parts, k=rng.randrange(30)))
            assert transducer.count(text) == count(text), text


def test_scores_know_training_words(docs, none):
    rows = score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    lower = lambda t: [w.translate({a: a + 32 for a in range(65, 91)}) for w in words(t)]
    seen = [w for r in docs.collect() if r.doc_id is not None and r.doc_id % 2 == 0 for w in [*lower(r.text), " "]]
    counts = {w: seen.count(w) for w in set(seen)}
    base = lambda t: sum(np.log10((counts.get(w, 0) + 0.5) / (len(seen) + 0.5 * (len(counts) + 1))) for w in [*lower(t), " "])
    assert sorted((r.doc_id or -1, r.n_tokens, round(r.base_score, 3)) for r in rows) == sorted(
        (r.doc_id or -1, len(words(r.text)) + 1, round(base(r.text), 3)) for r in docs.collect())
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert score_texts(none, F.lit(True)).count() == 0
    assert {r.n_known for r in score_texts(docs, F.lit(False)).collect()} == {0}


def test_scores_know_the_order_of_rare_words(spark, monkeypatch):
    # Made-up words: 3,000 fixed pairs, each seen four times among 24,000 words.
    rng, rows = random.Random(8), []
    for i in range(4):
        order = rng.sample(range(3000), 3000)
        rows += [(i * 100 + j, " ".join(f"left{n}x right{n}x" for n in order[j * 30 : j * 30 + 30])) for j in range(100)]
    rows += [(1000, "left5x right5x left9x right9x"), (1000, "left5x right5x left9x right9x"), (1001, "left5x right9x left9x right5x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    results = []
    for known in (1_000_000, 10):
        monkeypatch.setattr("eventscope.llm.scoring.KNOWN", known)
        scored = score_texts(texts, F.col("doc_id") < 1000).where("doc_id >= 1000").orderBy("doc_id").collect()
        assert scored[0].score == pytest.approx(scored[1].score) and scored[0].base_score == pytest.approx(scored[2].base_score)
        assert scored[0].score > scored[2].score + 4
        results.append([r.score for r in scored])
    assert results[0] == pytest.approx(results[1])


def test_repeated_passages_go_from_later_documents(docs, none):
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    first = {}
    for doc, w in rows:
        for i in range(len(w) - 12 if doc is not None else 0):
            key = tuple(w[i : i + 13])
            first[key] = min(doc, first.get(key, doc))
    expected = []
    for doc, w in rows:
        gone = {j for i in range(len(w) - 12) if doc is not None and first[tuple(w[i : i + 13])] < doc for j in range(i, i + 13)}
        expected.append((str(doc), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.text) for r in found) == sorted(expected)
    assert any(gone for _, gone, _ in expected) and remove_repeated_passages(none).count() == 0


def test_near_duplicates_are_grouped_as_by_all_pairs(docs, none):
    rows = docs.collect()
    lower = [[w.translate({a: a + 32 for a in range(65, 91)}) for w in words(r.text)] for r in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in lower]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    name = lambda g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
    expected = sorted((str(r.doc_id), len(s), str(name(g))) for r, s, g in zip(rows, sets, group))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_duplicates(docs).collect()) == expected
    assert near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {*((i, 0) for i in range(41)), (100, 100), (101, 100)}


def test_passages_are_found_when_a_few_words_change(spark, docs, none):
    passage = "what would the quick brown fox have said about lazy dogs on that cold morning in june".split()
    changed = [w if i % 6 else "other" for i, w in enumerate(passage)]
    held = spark.createDataFrame(
        [(1000, "before " * 50 + " ".join(passage) + " after" * 50), (1001, " ".join(changed)), (1002, " ".join(passage[:5]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "")], "item_id long, text string")
    found = find_passages(docs.select("doc_id", "text").unionByName(held), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000, 1), (1001, 1)}
    assert find_passages(none, benchmark).count() == 0 and find_passages(docs, benchmark.limit(0)).count() == 0


def test_long_passages_are_found(spark):
    # Made-up words; every second copy has a fifth of its words changed.
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    passages = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([20, 59, 120, 130, 200, 210, 300, 310, 900, 910])]
    copy = lambda i, text: " ".join("other" if i % 2 and at % 5 == 2 else w for at, w in enumerate(text.split()))
    held = [(i, " ".join(rng.choices(vocabulary, k=37 + i)) + " " + copy(i, text) + " end" * 40) for i, text in passages]
    half = [(100 + i, " ".join(text.split()[: len(text.split()) // 2])) for i, text in passages]
    found = find_passages(spark.createDataFrame(held + half, "doc_id long, text string"), spark.createDataFrame(passages, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in passages]


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 2, 5]), np.array([2, 9, 3, 5, 2])) == 3


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        order = [i for i in np.lexsort((np.arange(600), -np.round(unit @ unit[q], 12))) if i != q][:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        hits += len({r.vec_id for r in own} & set(order))
    assert hits >= 0.9 * 60
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 50), key=lambda r: r.rank)] == [51, 52, 53, 54, 55]


def test_nearest_vectors_compares_a_bounded_number_at_once(spark, monkeypatch):
    from eventscope.llm import neighbours

    best = neighbours._best

    def bounded(queries, vectors, ids, k):
        # The measurement of the width numbers its vectors from 0.
        assert ids[0] < 1000 or (len(vectors) <= 160 and len(queries) <= 64), (len(vectors), len(queries))
        return best(queries, vectors, ids, k)

    monkeypatch.setattr(neighbours, "_best", bounded)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 32, raising=False)
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(600, 16))
    vectors[200:] = vectors[0] + rng.normal(size=(400, 16)) * 1e-5
    rows = [(1000 + i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 2 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    expected = {1000 + q: np.sort(near[q])[-5:].sum() for q in range(0, 600, 2)}
    assert len(found) == 5 * len(expected)
    right = [abs(sum(r.score for r in found if r.query_id == q) - s) < 1e-9 for q, s in expected.items()]
    assert np.mean(right) >= 0.9


def test_archives_round_trip_and_salvage(spark, tmp_path):
    import gzip

    rows = [(1, "http://a/é x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (None, "http://c", "WARC/1.1\r\n\r\n")]
    folder = str(tmp_path / "archives")
    write_archives(page_records(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)), folder)
    found = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert {k: (r.record_type, r.payload_bytes, r.refers_to) for k, r in found.items()} == {
        "<urn:page:1>": ("response", 9, None), "<urn:page:2>": ("revisit", 9, "<urn:page:1>"),
        "<urn:page:3>": ("response", 0, None), "<urn:page:>": ("response", 12, None)}
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "archives").glob("part-*")))
    whole = list(salvage(data))
    # Deliberately damaged: one byte of the second record's length is made unreadable.
    at = data.index(b"Content-Length: ", whole[1].offset) + 16
    kinds = [r.kind for r in salvage(data[:at] + b"x" + data[at + 1 :])]
    assert kinds.count("gap") == 1 and len(kinds) == 4
    members = [gzip.compress(data[r.offset : r.offset + r.length]) for r in whole]
    broken = members[0] + members[1][:-9] + members[2] + b"junk" + members[3]
    assert [r.kind == "gap" for r in salvage(broken)] == [False, True, False, True, False]


def test_salvage_keeps_the_valid_records_of_a_damaged_member():
    import gzip

    # Made-up records; the length of the third is deliberately made unreadable.
    record = lambda i, size: f"WARC/1.1\r\nWARC-Record-ID: {i}\r\nContent-Length: {size}\r\n\r\nabcde\r\n\r\n".encode()
    data = gzip.compress(b"".join(record(i, "x" if i == 2 else 5) for i in range(5)))
    assert [r.headers.get("warc-record-id", r.kind) for r in salvage(data)] == ["0", "1", "gap", "3", "4"]
