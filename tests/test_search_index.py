"""Searches through the trigram index find what a full scan finds."""

import random
import re

from support import spark_rows
from zaiko.operators import filters as flt
from zaiko.operators import search_index
from zaiko.operators.saved import SavedComparison

PIECES = ["tea", "茶", "麦茶 ", "a", "K", "İ", "ｔｅ", "é", "12", ".", " ", "x", "s"]


def fold(text):
    return text.translate(str.maketrans(*search_index.LETTERS_ALIKE)).lower()


def test_every_match_has_the_required_trigrams():
    draw = random.Random(7)
    marks = ["*", "+", "?", "{2}", "{0,1}", "+?", "|", "^", "$", r"\d", r"\.", ".*"]
    tried = 0
    for _ in range(20_000):
        pattern = "".join(draw.choice(PIECES + marks[: draw.choice([0, 12])]) for _ in range(draw.randint(1, 5)))
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(1, 8)))
        try:
            matches = re.search(pattern, text, re.IGNORECASE)
        except re.error:
            continue
        needed = search_index.required_trigrams(pattern)
        if matches and needed:
            tried += 1
            assert any(all(run in fold(text) for run in runs) for runs in needed), (pattern, text, needed)
    assert tried > 200


def test_saved_searches_equal_a_full_scan(spark, scratch):
    from test_saved import wide_comparison

    rows = wide_comparison(spark, 3_000).checkpoint()
    saved = SavedComparison(spark, scratch)
    saved.save(rows)
    for pattern in ("PRODUCT 0001", "t 00012|001234", "^1", "倉庫", "ct 00[12]", "no such name", "12$"):
        expected = rows.where(flt.search_predicate(pattern)).select("store_code", "product")
        assert spark_rows(saved.filtered(pattern).select("store_code", "product")) == spark_rows(expected), pattern
    assert saved.filtered("product 0001", stock="10-19").count() == rows.where(flt.filter_predicate("product 0001", "10-19")).count()
