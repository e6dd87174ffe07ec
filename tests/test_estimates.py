"""Estimates, samples, similarity and clusters against brute-force answers on small data."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from zaiko.functions.constants import UNREGISTERED
from zaiko.operators.graph import name_components
from zaiko.operators import similarity
from zaiko.operators.sampling import sample_per_group
from zaiko.operators.similarity import similar_pairs
from zaiko.plans import estimates
from zaiko.plans.flows import TableFlow


@pytest.fixture(scope="module")
def flow(spark, sf_small):
    return TableFlow.load(spark, sf_small)


def test_approx_distinct_within_five_percent(spark, sf_small, flow):
    exact = {r["store_code"]: r["n"] for r in flow.comparison.groupBy("store_code").agg(F.count("*").alias("n")).collect()}
    got = {r["store_code"]: r["approx_products"] for r in estimates.approx_distinct_products(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf_small, flow):
    values = defaultdict(list)
    for r in flow.comparison.select("store_code", "qty_new").collect():
        values[r["store_code"]].append(r["qty_new"])
    for r in estimates.approx_stock_quantiles(spark, sf_small).collect():
        vals = sorted(values[r["store_code"]])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(k - target) <= tol for k in ranks)


def test_heavy_hitters_exact_threshold(spark, sf_small, flow):
    counts = defaultdict(int)
    for r in flow.lines.select("code").collect():
        counts[r["code"]] += 1
    n = sum(counts.values())
    got = {r["code"]: r for r in estimates.heavy_hitter_codes(spark, sf_small).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
            assert abs(got[code]["approx_lines"] - c) <= 0.001 * n
            assert math.isclose(got[code]["share"], got[code]["approx_lines"] / n)
        if c < 0.009 * n:
            assert code not in got


def test_sample_has_exact_size_real_rows_and_is_seeded(spark):
    # Made-up groups with very different sizes, including a single-row group.
    rows = [(g, i, f"v{g}-{i}") for g, size in ((1, 1), (2, 57), (3, 1000), (4, 12345)) for i in range(size)]
    df = spark.createDataFrame(rows, "g long, i long, v string").repartition(7)
    size = F.greatest(F.lit(1), F.ceil(F.lit(0.01) * F.col("n")))
    a = sample_per_group(df, "g", "i", size, seed=5).collect()
    b = sample_per_group(df, "g", "i", size, seed=5).collect()
    c = sample_per_group(df, "g", "i", size, seed=6).collect()
    per_group = defaultdict(set)
    for r in a:
        per_group[r["g"]].add(r["i"])
        assert r["v"] == f"v{r['g']}-{r['i']}"
    assert {g: len(s) for g, s in per_group.items()} == {1: 1, 2: 1, 3: 10, 4: 124}
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)


def test_sample_is_roughly_uniform(spark):
    rows = [(1, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g long, i long")
    hits = defaultdict(int)
    for seed in range(30):
        for r in sample_per_group(df, "g", "i", F.lit(100), seed).collect():
            hits[r["i"] // 500] += 1
    # Four quarters of the rows should each get about a quarter of 3000 picks.
    assert all(600 <= v <= 900 for v in hits.values()), dict(hits)


def test_recount_sample_sizes(spark, sf_small, flow):
    valid_lines = flow.lines.join(flow.valid.select("upload_id"), "upload_id", "left_semi")
    n = {r["upload_id"]: r["n"] for r in valid_lines.groupBy("upload_id").agg(F.count("*").alias("n")).collect()}
    got = defaultdict(int)
    for r in estimates.recount_sample(spark, sf_small).collect():
        got[r["upload_id"]] += 1
    assert got == {u: max(1, math.ceil(0.01 * k)) for u, k in n.items()}


def brute_jaccard(sets):
    names = sorted(sets)
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            inter = len(sets[a] & sets[b])
            out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_similar_pairs_against_brute_force(spark):
    # Made-up sets: a family of overlapping sets with known Jaccard values.
    base = [f"p{i}" for i in range(100)]
    sets = {
        "s1": set(base),
        "s2": set(base[:80]) | {f"x{i}" for i in range(10)},
        "s3": set(base[:50]) | {f"y{i}" for i in range(50)},
        "s4": {f"z{i}" for i in range(60)},
        "s5": set(base[10:90]),
        "s6": set(base[:55]) | {f"w{i}" for i in range(45)},
    }
    rows = [(s, p) for s, items in sets.items() for p in items]
    df = spark.createDataFrame(rows, "s string, p string")
    got = {(r["a"], r["b"]): r["jaccard"] for r in similar_pairs(df, "s", "p", 0.5).collect()}
    exact = brute_jaccard(sets)
    for pair, j in exact.items():
        if j >= 0.55:
            assert pair in got and math.isclose(got[pair], j), pair
        if j < 0.45:
            assert pair not in got, pair


def test_few_candidates_among_many_sets(spark):
    """Three hundred made-up stores that share common products, thirty of them in pairs alike."""
    draw = random.Random(3)
    common = [f"p{i}" for i in range(5000)]
    sets = {f"s{i:03d}": set(draw.sample(common, 1200)) for i in range(270)}
    for i in range(30):
        kept = sorted(sets[f"s{i:03d}"])
        sets[f"t{i:03d}"] = set(draw.sample(kept, 900)) | set(draw.sample(common, 200))
    items = spark.createDataFrame([(s, sorted(items)) for s, items in sets.items()], "s string, items array<string>")
    members = items.select("s", F.explode("items").alias("p")).checkpoint()
    hashes = similarity.minhash_signatures(members, "s", "p", 576).checkpoint()
    candidates = similarity.candidate_pairs(hashes, "s", 4)
    likely = {tuple(r) for r in similarity.likely_pairs(candidates, hashes, members, "s", 0.5, 576).collect()}
    wanted = {pair for pair, j in brute_jaccard(sets).items() if j >= 0.55}
    assert len(wanted) >= 25 and wanted <= likely and len(likely) <= 2 * len(wanted)
    assert candidates.count() < len(sets) ** 2 / 2 * 0.15


def test_alike_sets_travel_once_per_shard_not_per_pair(spark):
    """Eighty made-up stores of one kind, of which every pair is compared."""
    draw = random.Random(5)
    common = [f"p{i}" for i in range(300)]
    sets = {f"s{i:02d}": set(draw.sample(common, 200)) for i in range(80)}
    members = spark.createDataFrame([(s, p) for s, items in sets.items() for p in items], "s string, p string")
    exact = brute_jaccard(sets)
    pairs = spark.createDataFrame(list(exact), "a string, b string")
    compared = similarity.exact_jaccard(pairs, members, "s", "p", shard_items=3000)  # six shards
    got = {(r["a"], r["b"]): r["jaccard"] for r in compared.collect()}
    assert got.keys() == exact.keys() and all(math.isclose(got[pair], exact[pair]) for pair in exact)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and "Join" not in plan  # no join of pairs with members


def test_similar_assortments_against_brute_force(spark, sf_small, flow):
    newest = flow.tagged_totals.where((F.col("slot_no") == F.col("newest_slot")) & (F.col("product") != UNREGISTERED))
    sets = defaultdict(set)
    for r in newest.select("store_code", "product").collect():
        sets[r["store_code"]].add(r["product"])
    exact = brute_jaccard(sets)
    got = {(r["store_a"], r["store_b"]): r["jaccard"] for r in estimates.similar_assortments(spark, sf_small).collect()}
    for pair, j in exact.items():
        if j >= 0.55:
            assert pair in got
        if j < 0.45:
            assert pair not in got
    for pair, j in got.items():
        assert abs(j - exact[pair]) <= 0.05


def union_find_clusters(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, code in edges:
        a, b = find(("n", name)), find(("c", code))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    for name, code in edges:
        groups[find(("n", name))].update({("n", name), ("c", code)})
    return groups


def test_components_against_union_find(spark):
    # Made-up names and codes: a rename chain, a shared code and a lone product.
    edges = [("A", "1"), ("A2", "1"), ("A2", "2"), ("A3", "2"), ("B", "3"), ("C", "4"), ("C", "5"), ("D", "5"), ("E", "6")]
    df = spark.createDataFrame(edges, "name string, code string")
    got = {r["name"]: r["label"] for r in name_components(df).collect()}
    for members in union_find_clusters(edges).values():
        names = sorted(m[1] for m in members if m[0] == "n")
        assert {got[n] for n in names} == {names[0]}


def test_product_identity_clusters(spark, sf_small, flow):
    edges = [
        (r["product"], r["code"])
        for r in flow.master.join(flow.valid.select("upload_id"), "upload_id", "left_semi").select("product", "code").distinct().collect()
    ]
    want = {}
    for members in union_find_clusters(edges).values():
        names = sorted(m[1] for m in members if m[0] == "n")
        codes = {m[1] for m in members if m[0] == "c"}
        for n in names:
            want[n] = (names[0], len(names), len(codes))
    got = {r["product"]: (r["cluster"], r["names"], r["codes"]) for r in estimates.product_identity_clusters(spark, sf_small).collect()}
    assert got == want


def test_stockout_model_beats_base_rate_on_held_out_stores(spark, data_root):
    from zaiko.operators import models

    flow = TableFlow.load(spark, f"{data_root}/sf0.01")
    examples = models.stockout_examples(models.product_series(flow.tagged_totals, flow.sequence)).cache()
    held = F.abs(F.xxhash64("store_code", "product")) % 4 == 0
    train, test = examples.where(~held), examples.where(held)
    model = models.fit_stockout_model(train)
    scored = model.transform(test).select("label", "prediction").collect()
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    positives = sum(r["label"] for r in scored) / len(scored)
    assert accuracy >= max(positives, 1 - positives)


def test_stockout_scores_are_probabilities(spark, sf_small):
    rows = estimates.stockout_risk_model(spark, sf_small).collect()
    assert rows and all(0.0 <= r["risk"] <= 1.0 and r["qty_new"] >= 1 for r in rows)


def test_anomaly_scores_flag_an_injected_miscount(spark):
    # Made-up store history: steady counts with one count typed ten times too high.
    from zaiko.operators import models

    rows = []
    for slot in range(1, 7):
        for p in range(30):
            qty = 20 + (p % 5) + slot
            if p == 7 and slot == 4:
                qty = 250
            rows.append(("S1", slot, f"item{p}", qty))
    tagged = spark.createDataFrame(rows, "store_code string, slot_no int, product string, qty long")
    seq = spark.createDataFrame([("S1", s, True) for s in range(1, 7)], "store_code string, slot_no int, comparable boolean")
    scores = models.anomaly_scores(models.product_series(tagged, seq))
    flagged = {(r["slot_no"], r["product"]) for r in scores.where("flagged").collect()}
    assert (4, "item7") in flagged
    assert len(flagged) <= 3


def test_a_product_series_totals_the_uploads_once(spark, sf_small):
    from zaiko.operators import models

    flow = TableFlow.load(spark, sf_small)
    plan = models.product_series(flow.tagged_totals, flow.sequence)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("stock_counts.parquet") == 1


def test_anomaly_scores_use_medians_over_the_counts_a_product_was_found_at(spark):
    # Made-up counts: the product is missing at count 3, and one quantity lies between two others.
    from zaiko.operators import models

    tagged = spark.createDataFrame([("S1", slot, "item", qty) for slot, qty in [(1, 10), (2, 13), (4, 40), (5, 12)]], "store_code string, slot_no int, product string, qty long")
    seq = spark.createDataFrame([("S1", s, True) for s in range(1, 6)], "store_code string, slot_no int, comparable boolean")
    series = models.product_series(tagged, seq)
    rows = {r["slot_no"]: (r["slot_rank"], r["next_slot_no"], r["qty"], r["prev_qty"], r["next_qty"], r["seen"]) for r in series.collect()}
    assert rows == {
        1: (1, 2, 10, 0, 13, True),
        2: (2, 3, 13, 10, 0, True),
        3: (3, 4, 0, 13, 40, False),
        4: (4, 5, 40, 0, 12, True),
        5: (5, None, 12, 40, 0, True),
    }
    assert {(r["expected"], r["mad"]) for r in series.collect()} == {(12.5, 1.5)}


def test_components_on_a_long_rename_chain(spark):
    # Made-up chain: n000 - c0 - n001 - c1 - ... - n120, plus a separate pair.
    edges = [(f"n{i:03d}", f"c{i}") for i in range(120)] + [(f"n{i + 1:03d}", f"c{i}") for i in range(120)] + [("x", "z")]
    df = spark.createDataFrame(edges, "name string, code string")
    got = {r["name"]: r["label"] for r in name_components(df).collect()}
    assert {got[f"n{i:03d}"] for i in range(121)} == {"n000"}
    assert got["x"] == "x"
