import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cinecast.llm import jaccard_join
from cinecast.llm.jaccard_join import Similarity, region_links, similar_groups
from cinecast.operators.components import connected_components
from cinecast.session import Workspace
from tests.llm.support import documents, words


def edited(rng, text, edits):
    found = text.split()
    for _ in range(edits):
        found[rng.randrange(len(found))] = f"new{rng.randrange(10**6)}"
    return " ".join(found)


def brute(texts, similarity):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = similarity.words
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity.least * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "CELL", 40)  # makes the large family a region that pivots cut
    monkeypatch.setattr(jaccard_join, "PIVOTS", 60)
    rng = random.Random(9)
    base = words(rng, 150, 10_000)
    texts = [edited(rng, base, rng.randrange(8)) for _ in range(250)]
    for _ in range(60):
        own = words(rng, rng.randint(1, 120), 10_000)
        texts += [own, edited(rng, own, 1), own.upper() + " \n", f"{own} {base[:300]}"]
    texts += [None, "", " \t", "one", "ONE", "one two", words(rng, 20_000)]
    rng.shuffle(texts)
    found = similar_groups(documents(spark, texts), similarity, Workspace.fresh(spark, "test"))
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert rows == brute(texts, similarity)


def test_cut_regions_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 50)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 30)
    rng = random.Random(10)
    texts = [words(rng, 60, 10_000) for _ in range(8)]
    for _ in range(300):  # chains of edits that lead away from eight unrelated texts, with loose ends
        texts.append(edited(rng, rng.choice(texts), rng.choice([1, 1, 2, 5])))
    table = documents(spark, texts).select(F.col("doc_id").alias("node"), "text")
    regions = table.select(F.lit(7).cast("bigint").alias("region"), "node")
    work = Workspace.fresh(spark, "test")
    links = region_links(regions, table, Similarity(1, 90), work)
    found = {r["node"]: r["component"] for r in connected_components(links, work, "c").collect()}
    expected = brute(texts, Similarity(1, 90))
    assert {i: found.get(i, i) for i in range(len(texts))} == {i: group for i, (_, group) in expected.items()}


def test_texts_too_far_from_all_others_need_no_pivots(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL", 50)
    rng = random.Random(11)
    base = words(rng, 150, 10_000)
    table = documents(spark, [edited(rng, base, 15) for _ in range(200)]).select(F.col("doc_id").alias("node"), "text")
    regions = table.select(F.lit(7).cast("bigint").alias("region"), "node")
    work = Workspace.fresh(spark, "test")
    assert region_links(regions, table, Similarity(5, 80), work).isEmpty()
    assert not [path for path in Path(work.root.removeprefix("file:")).iterdir() if path.name.startswith("cut_")]


@pytest.mark.parametrize("counted", [1 << 24, 9_000])
def test_crowded_regions_move_texts_not_single_shingles(spark, monkeypatch, counted):
    monkeypatch.setattr(jaccard_join, "COUNTED", counted)  # the smaller one deals the shingles into several slices
    rng = random.Random(12)
    base = words(rng, 100, 10_000)
    texts = [edited(rng, base, rng.randrange(30)) for _ in range(60)]
    table = documents(spark, texts).select(F.col("doc_id").alias("node"), "text", F.lit(True).alias("open"))
    large = table.withColumn("region", F.pmod("node", F.lit(2)))
    similarity = Similarity(2, 80)
    slices = max(sum(map(len, texts[i::2])) // counted + 1 for i in range(2))
    assert jaccard_join.region_sets(large, similarity).count() <= slices * len(texts)
    assert (slices > 1) == (counted == 9_000)

    sets = [set(jaccard_join.shingles(text, 2).tolist()) for text in texts]
    expected = set()
    for i, own in enumerate(sets):
        others = set().union(*(s for j, s in enumerate(sets) if j % 2 == i % 2 and j != i))
        shared, smallest = len(own & others), min(map(len, sets[i % 2 :: 2]))
        if 100 * shared >= 80 * (len(own) - shared + max(smallest, shared)):
            expected.add((i % 2, i))
    kept = jaccard_join._linkable(large, similarity, Workspace.fresh(spark, "test"), "sets")
    assert {(r["region"], r["node"]) for r in kept.collect()} == expected and 0 < len(expected) < len(texts)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 400)] + [(0, i) for i in range(1, 60)] + [(7, 7), (3, 0)]
    table = spark.createDataFrame(links, "a bigint, b bigint")
    found = connected_components(table, Workspace.fresh(spark, "test"), "c").collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(60)} | {i: 100 for i in range(100, 401)}


def test_empty_table(spark):
    assert similar_groups(documents(spark, []), Similarity(), Workspace.fresh(spark, "test")).count() == 0
