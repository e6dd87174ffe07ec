"""Repeated phrases, vector codes and whitening against plain versions on small made-up tables."""

import hashlib
import random
from decimal import Decimal

import numpy as np
import pytest

from zaiko.llm import phrase_dedup, vector_codes, whitening

SCHEMA = "doc_id long, text string"
VECTORS = "vec_id long, embedding array<float>, label int"


def without_earlier_phrases(docs):
    """Per document, the words outside windows whose words start earlier, and the number removed."""
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        words = (text or "").encode().split()
        covered = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        yield doc_id, (b" ".join(word for i, word in enumerate(words) if i not in covered), len(words), len(covered))


def phrase_docs(kinds, seed=4):
    draw = random.Random(seed)
    pool = [" ".join(f"w{draw.randrange(kinds)}" for _ in range(draw.randint(15, 60))) for _ in range(12)]
    gaps = [" ", "\n", "\t \x0b", "　"]
    texts = [draw.choice(gaps).join(draw.choice(pool) for _ in range(draw.randint(0, 6))) for _ in range(60)]
    return [*((i * 7 % 61, text) for i, text in enumerate(texts)), (70, None), (71, ""), (72, "a " * 500), (73, "w1")]


@pytest.mark.parametrize("kinds, row_bits", [(2, 20), (1000, 20), (1000, 6)])  # a tiny sketch lets everything pass
def test_phrases_equal_brute_force(spark, kinds, row_bits):
    docs = phrase_docs(kinds)
    rows = phrase_dedup.remove_repeated_phrases(spark.createDataFrame(docs, SCHEMA).repartition(5), row_bits).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_words, r.n_removed) for r in rows} == dict(without_earlier_phrases(docs))


def test_phrases_meet_across_batches():
    """One anchor whose windows fill several Arrow batches."""
    import pyarrow as pa

    rows = [(doc, 0, 5, 2, 9, np.array([doc % 3, 100 + doc], np.int64).tobytes()) for doc in range(12)]
    names = ["doc_id", "digest", "start", "number", "anchor", "windows"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    table = pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
    for size in (1, 4, 12):
        later = [row for batch in phrase_dedup.later_windows(table.to_batches(max_chunksize=size)) for row in batch.to_pylist()]
        assert [(row["doc_id"], row["start"]) for row in later] == [(doc, 5) for doc in range(3, 12)]


def test_phrases_of_equal_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (None, text[:90], "z"), (2, text, None)], SCHEMA + ", body string")
    rows = phrase_dedup.remove_repeated_phrases(docs, 16).collect()
    covered = len(text[:90].split())
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, covered), (1, covered), (2, 30)]
    assert phrase_dedup.remove_repeated_phrases(docs.limit(0), 16).count() == 0


def vector_rows(count=150, size=32, seed=1):
    draw = np.random.default_rng(seed)
    values = np.round(draw.standard_normal((count, size)), 1).astype(np.float32)  # rounded, so that ties occur
    rows = [(int(i * 7 % count), row.tolist(), None if i % 7 == 0 else i % 3) for i, row in enumerate(values)]
    odd = [(1000, None, 1), (1001, [float("nan")] * size, 1), (1002, [None] + [0.5] * (size - 1), 1), (1003, [float("inf")] * size, 2)]
    return rows, odd + [(1004, [], 1), (1005, [1.0] * 3, 1)]


def plain_codes(rows, entries=64, parts=16):
    """Codes by comparing every part with every entry, in Python's whole numbers."""
    cut = {}
    for vec_id, vector, _ in sorted(rows, key=lambda row: row[0]):
        x = [int(np.floor(256 * np.float64(np.float32(c)))) for c in vector]
        width = len(x) // parts
        cut[vec_id] = [tuple(x[p * width : (p + 1) * width]) for p in range(parts)]
    books = [[cut[vec_id][p] for vec_id in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[p]))

    for _ in range(2):
        fresh = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for pieces in cut.values():
                members[nearest(p, pieces[p])[1]].append(pieces[p])
            fresh.append([tuple(sum(c) // len(own) for c in zip(*own)) if own else entry for own, entry in zip(members, books[p])])
        books = fresh
    codes = {i: [nearest(p, part) for p, part in enumerate(pieces)] for i, pieces in cut.items()}
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: ("".join(f"{entry:02x}" for _, entry in found), sum(d for d, _ in found)) for i, found in codes.items()}, digest


@pytest.mark.parametrize("count", [150, 20])  # fewer vectors than entries too
def test_vector_codes_equal_brute_force(spark, tmp_path, count):
    rows, odd = vector_rows(count)
    spark.createDataFrame(rows + odd, VECTORS).repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, digest = plain_codes(rows)
    by_label = {}
    for vec_id, _, label in rows:
        by_label[label] = by_label.get(label, 0) + codes[vec_id][1]
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    expected = {vec_id: (*codes[vec_id], by_label[label], digest) for vec_id, _, label in rows}
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == expected
    assert len(found) == len(rows)


def test_vector_codes_of_equal_rows_uneven_parts_and_no_rows(spark):
    rows = spark.createDataFrame([(None, [0.5] * 5, 1), (1, [0.5] * 5, 1), (1, [0.5] * 5, None)], VECTORS)
    coded, codebooks = vector_codes.compress_vectors(rows, parts=2, entries=2)
    assert {(bytes(r.code), r.error) for r in coded.collect()} == {(b"\0\0", 0)} and coded.count() == 3
    assert codebooks.tolist() == [[[128, 128, 128]] * 2, [[128, 128, 0]] * 2]
    coded, codebooks = vector_codes.compress_vectors(rows.limit(0))
    assert coded.count() == 0 and codebooks.size == 0


def test_eigenvectors_reach_double_precision():
    draw = np.random.default_rng(2)
    for size, values in ((40, np.linspace(1, 1.5, 40)), (120, np.r_[[5.0] * 3, np.linspace(0, 1, 117)]), (6, np.zeros(6))):
        turn, _ = np.linalg.qr(draw.standard_normal((size, size)))
        whole = (turn * values) @ turn.T
        found, vectors = whitening.leading_eigenvectors(lambda columns: whole @ columns, size, 6)
        assert np.allclose(found, np.sort(values)[::-1][:6], rtol=0, atol=1e-12)
        assert np.abs(whole @ vectors - vectors * found).max() < 1e-12
        assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)


def test_whitening_equals_dense_solution(spark):
    rows, odd = vector_rows(200, 12)
    rows = [(i, [4 * v[0], 3 * v[1] + v[0], *v[2:]], label) for i, v, label in rows]
    found = whitening.whiten(spark.createDataFrame(rows + odd, VECTORS).repartition(3)).collect()
    x = np.array([[int(np.floor(1024 * np.float64(np.float32(c)))) + 100_000 for c in v] for _, v, _ in rows])
    place = {vec_id: i for i, (vec_id, _, _) in enumerate(rows)}
    centred = x - x.mean(0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(x))
    variances, components = variances[::-1], components[:, ::-1]
    white = centred @ components / np.sqrt(variances)
    assert len(found) == 8 * len(rows)
    signs = {k: np.sign(sum(r.whitened * white[place[r.vec_id], k - 1] for r in found if r.component == k)) for k in range(1, 9)}
    for r in found:
        i, k = place[r.vec_id], r.component
        assert abs(r.whitened - signs[k] * white[i, k - 1]) < 1e-9
        assert r.deviation == Decimal(int(((len(x) * x[i] - x.sum(0)) ** 2).sum())) and r.n == len(x)
        assert abs(r.explained - variances[k - 1] / variances.sum()) < 1e-12 and r.identity_error < 1e-10


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.25, -0.5], 1), (1, [0.25, -0.5], 1), (None, [0.25, -0.5], None)], VECTORS)
    rows = whitening.whiten(same).collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)]
    assert {(r.whitened, r.explained, r.deviation, r.identity_error) for r in rows} == {(0, 0, 0, 0)}
    assert whitening.whiten(same.limit(0)).count() == 0


def test_deviations_beyond_a_long_stay_exact():
    fitted = whitening.Whitening(10**9, np.array([5, -7]), np.zeros(0), np.zeros((2, 0)), 0.0)
    assert fitted.deviations(np.array([[10, 3]])).to_pylist() == [Decimal((10**10 - 5) ** 2 + (3 * 10**9 + 7) ** 2)]
