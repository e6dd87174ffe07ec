"""De-duplication, mixing, fingerprints, quality and the pipeline on small made-up corpora."""

import hashlib
import math
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from zaiko.llm import line_dedup, mixing, personal_data, quality_classifier, quality_rules, simhash, suffix_dedup, winnowing

SCHEMA = "doc_id long, text string"


def words(draw, count, kinds=4000):
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(count))


def without_repeats(texts):
    """Each text without the bytes under 200-byte strings that start elsewhere too, and the removed bytes and runs."""
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for text in texts:
        marks = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                marks[i : i + 200] = b"\1" * 200
        yield bytes(b for b, m in zip(text, marks) if not m), sum(marks), len([run for run in bytes(marks).split(b"\0") if run])


@pytest.mark.parametrize("letters", ["a", "ab", "aé\n"])
def test_passages_equal_brute_force(spark, letters):
    draw = random.Random(3)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 600))) for _ in range(15)]
    texts += [a[7:] + b[:350] for a, b in zip(texts, texts[1:])] + [None, "x" * 199, "x" * 200, "aab" * 200]
    rows = suffix_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    expected = list(without_repeats([(t or "").encode() for t in texts]))
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == dict(enumerate(expected))


def test_equal_rows_and_null_ids_are_copies(spark):
    text = words(random.Random(1), 60)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text[:150])], SCHEMA)
    rows = suffix_dedup.remove_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]


def test_lines_equal_plain_count(spark):
    draw = random.Random(2)
    pool = [f"This line number {i} is long enough" for i in range(8)] + ["short", "", "  tHIS line number 1 is long enough\t"]
    docs = [(i, "\n".join(draw.choice(pool) for _ in range(draw.randint(0, 6)))) for i in range(25)] + [(99, None)]
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[line.strip().lower()].add(doc_id)

    def stays(doc_id, line):
        own = holders[line.strip().lower()]
        return len(line.strip()) < 20 or len(own) < 3 or max(own) == doc_id

    expected = {d: "\n".join(line for line in (t or "").split("\n") if stays(d, line)) for d, t in docs}
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in rows} == expected


def test_line_tables_find_their_keys_only():
    hashes = [hashlib.md5(bytes([i % 256, i // 256])).digest() for i in range(4000)]
    table = line_dedup.LineTable.build(hashes[:3000], np.arange(1, 3001), np.arange(3000))
    counts, keepers = table.reader()(hashes)
    assert counts.tolist() == [*range(1, 3001), *[0] * 1000] and keepers[:3000].tolist() == list(range(3000))


def test_lines_of_busy_shards_have_several_readers(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 50)
    monkeypatch.setattr(line_dedup, "READER_LINES", 40)
    docs = [(i, f"a line that every document has\na line that only number {i} has\nshort") for i in range(300)]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t if i == 299 else t.split("\n", 1)[1] for i, t in docs}
    assert {(r.n_lines, r.n_dropped) for r in rows if r.doc_id < 299} == {(3, 1)}


def test_trie_join_equals_brute_force():
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3, 400), dtype=np.uint64)
    prints = np.unique(np.repeat(centres, 20) ^ flips[0] ^ flips[1] ^ flips[2])
    pairs = set()
    for left, right in simhash.trie_pairs(prints, np.zeros(len(prints), np.int64), 4):
        pairs |= set(zip(left.tolist(), right.tolist()))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert pairs == {(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b}


def test_near_groups_equal_brute_force():
    draw = np.random.default_rng(8)
    centres = draw.integers(0, 1 << 63, 12, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (5, 600), dtype=np.uint64)
    prints = np.unique(np.repeat(centres, 50) ^ np.bitwise_xor.reduce(flips))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    expected = np.arange(len(prints))
    for _ in prints:
        expected = np.where(near, expected, len(prints)).min(axis=1)
    assert len(set(expected)) > 12
    assert simhash.near_groups(prints, np.zeros(len(prints), np.int64), 4).tolist() == expected.tolist()


def test_many_close_fingerprints_need_little_memory():
    """43,745 fingerprints with up to three bits set: some 200 million near pairs in one bucket."""
    ones = [1 << i for i in range(64)]
    prints = np.array(sorted(sum(bits) for n in range(4) for bits in combinations(ones, n)), np.uint64)
    tracemalloc.start()
    groups = simhash.near_groups(prints, np.zeros(len(prints), np.int64), 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not groups.any() and peak < 100e6


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [words(draw, 300) for _ in range(12)]
    texts += [t.replace("w1", "W1", 5) + " end" for t in texts[:6]] + ["", None, "one two", "One  two"]
    rows = {r.doc_id: r for r in simhash.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    hashes = [xxh64_intdigest(" ".join(texts[0].split()[i : i + 4]), 42) for i in range(297)]
    assert rows[0].fingerprint % (1 << 64) == sum((sum(h >> b & 1 for h in hashes) * 2 > 297) << b for b in range(64))
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((rows[a].fingerprint ^ rows[b].fingerprint) % (1 << 64)).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    assert {i: r.component_id for i, r in rows.items()} == group and group[13] == 1


def test_mix_meets_targets(spark):
    draw = random.Random(7)
    docs = [(i, words(draw, draw.randint(0, 40)), draw.choice(["a", "a", "a", "b", "é", None])) for i in range(3000)]
    docs.append((-1, None, "only null"))
    mixed = mixing.mix_sources(spark.createDataFrame(docs, SCHEMA + ", source string"))
    taken, sizes, targets = Counter(), Counter(), {}
    for row in mixed.collect():
        assert row._size == len((row.text or "").split()) and row._copies <= 3
        taken[row.source] += row._copies * row._size
        sizes[row.source] += row._size
        targets[row.source] = row._mix.target
    # Weights 5, 2, 1, 5, 2 in order, null last; no source stands above three times its size.
    total, weights = sum(sizes.values()), {"a": 5, "b": 2, "only null": 1, "é": 5, None: 2}
    capped = {s for s in weights if targets[s] == 3 * sizes[s]}
    level = (total - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
    for source, weight in weights.items():
        assert targets[source] == pytest.approx(min(3 * sizes[source], weight * level))
        assert abs(taken[source] - targets[source]) <= 40


def plain_fingerprint(text):
    own = text.split()
    if any(len(word) > 64 for word in own):
        own = [word[i : i + 64] for word in own for i in range(0, len(word), 64)]
    entries = []
    hashes = [xxh64_intdigest(word, 42) for word in own] + [0] * 4
    for i in range(max(1, len(own) - 4)) if own else ():
        value = 0
        for own_hash in hashes[i : i + 5]:
            value = (value << 1 & (1 << 64) - 1 | value >> 63) ^ own_hash
        value = value << 26 & (1 << 64) - 1 | (1 << 26) - 1 - i
        entries.append(value - (value >> 63 << 64))
    return list(dict.fromkeys(min(entries[i : i + 16]) for i in range(max(1, len(entries) - 15)))) if entries else []


def test_winnowing_equals_plain_python(spark):
    draw = random.Random(9)
    texts = ["", " \n", "x" * 150, "one", *(words(draw, draw.randint(1, 80), 5) for _ in range(40))]
    rows = winnowing.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {r.doc_id: r.entries for r in rows} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_edited_texts_follow_the_next_document(spark):
    docs = [(5, "abcdef"), (7, "xy"), (9, None), (7, "xy"), (None, "12345")]
    rows = winnowing.compare_with_edited(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.edited) for r in rows) == [(0, "123ab"), (5, "abcxy"), (7, "x"), (7, "x"), (9, "")]


def test_repeated_word_windows():
    assert quality_rules.repeated_words(b"a b c d a b c".split()) == 6
    assert quality_rules.repeated_words(b"a a a a".split()) == 4
    assert quality_rules.repeated_words(b"a b c".split()) == quality_rules.repeated_words([]) == 0
    assert quality_rules.duplicate_lines(b"a\n\n a\na\n\n") == 1


def test_quality_verdicts_equal_plain_counts(spark):
    draw = random.Random(13)
    texts = [words(draw, draw.randint(0, 200), 12) + draw.choice(["", " #é|", "\nw1 w2\n\nw1 w2"]) for _ in range(80)] + [None, " \n"]
    trusted = range(0, 80, 2)
    held_back = {i for i in trusted if (xxh64_intdigest(i.to_bytes(8, "little"), 42) + (1 << 63)) % (1 << 64) % 5 == (1 << 63) % 5}
    grams = [[*own, *zip(own, own[1:])] for own in ((t or "").split() for t in texts)]
    good = Counter(gram for i in trusted if i not in held_back for gram in grams[i])
    everything = Counter(gram for own in grams for gram in own)
    share = good.total() / everything.total()
    ratio = {gram: math.log(good[gram] + 3) - math.log(n * share + 3) for gram, n in everything.items()}
    scores = [sum(ratio[gram] for gram in own) / max(1, len(own)) for own in grams]
    lowest, median = np.quantile([round(scores[i], 3) for i in held_back if grams[i]], [0.005, 0.5])

    ids = spark.createDataFrame([(i,) for i in trusted], "id long")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(list(enumerate(texts)), SCHEMA), ids).collect()}
    assert len(rows) == len(texts) and 0 < len(held_back) < len(trusted)
    for i, text in enumerate(texts):
        own, lines = (text or "").split(), [line for line in (text or "").split("\n") if line.strip()]
        row = rows[i]
        assert row.score == pytest.approx(scores[i])
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(own), len("".join(own)), sum(c in "#*$%&|<>" for c in text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(own) < 50 or 2 * row.n_repeat_words > len(own))
        assert row.kept == (not row.base_failed and scores[i] >= 2 * lowest - median)


def corpus(count):
    """Good prose and junk with symbols, made up for the test: (doc_id, text, lang, source, n_chars) and labels."""
    draw = random.Random(10)
    docs, labels = [], []
    for i in range(count):
        good = draw.random() < 0.7
        text = words(draw, draw.randint(60, 150), 400)
        text = text if good else text.replace(" ", "### ").upper()
        docs.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(good), 0))
    return docs, labels


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = corpus(600)
    docs += [(1000, docs[0][1], "en", "s1", docs[0][4]), (1001, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict((i, quality) for i, quality, _ in labels)


def test_classifier_is_right_on_held_out_texts(spark, tables):
    folder, labels = tables
    rows = [r for r in quality_classifier.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 100 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.97


def test_rules_keep_good_texts(spark, tables):
    folder, labels = tables
    rows = [r for r in quality_rules.quality_rules(spark, folder).collect() if r.doc_id in labels]
    assert all(r.kept == bool(labels[r.doc_id]) for r in rows)


def test_pipeline_stages(spark, tables):
    folder, labels = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert {r.doc_id for r in good.collect()} - {1001} >= {i for i, quality in labels.items() if quality}
    one = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs), folder)
    assert one.count() == 601 and one.where("doc_id = 1000").count() == 0
    result = corpus_pipeline.run(spark, folder)
    assert result.count() > 100 and result.where("not round_trip").count() == 0


def test_different_texts_with_null_or_shared_ids_stay(spark):
    draw = random.Random(12)
    a, b, c, d = (words(draw, 300) for _ in range(4))
    rows = [(None, a), (None, b), (1, c), (1, d), (2, c), (None, d), (1, c)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], f"{SCHEMA}, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, a), (0, b), (1, c), (1, d)])


OPERATORS = {
    "passages": suffix_dedup.remove_repeated_passages,
    "near duplicates": simhash.group_near_duplicates,
    "mix": mixing.mix_sources,
    "lines": line_dedup.drop_repeated_lines,
    "fingerprints": winnowing.compare_with_edited,
    "personal data": personal_data.find_personal_data,
    "rules": lambda docs: quality_rules.judge_quality(docs, docs.select("doc_id")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, name):
    schema = "doc_id long, text string, source string, body string, id int, score int, text_ int, entries int, line int"
    odd = [(None, None, None, None, 1, 1, 1, 1, 1), (1, "a b", "s", "b", 1, 1, 1, 1, 1), (1, "a b", "s", "b", 1, 1, 1, 1, 1)]
    assert OPERATORS[name](spark.createDataFrame([], schema)).count() == 0
    assert OPERATORS[name](spark.createDataFrame(odd, schema)).count() == 3
