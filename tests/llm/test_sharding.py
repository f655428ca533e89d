from collections import Counter, defaultdict

from cinecast.llm.sharding import with_shards
from cinecast.session import Workspace


def deal(spark, groups, shards=4):
    rows = [(i, g, "old") for i, g in enumerate(groups)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text_group string, slot string")
    placed = with_shards(docs, "text_group", ["doc_id"], shards, Workspace.fresh(spark, "test"))
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in placed.collect()}


def check_places(found, rows, shards=4):
    assert sorted(found) == list(range(rows))
    slots = defaultdict(list)
    for shard, slot in found.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_small_groups_stay_together(spark):
    groups = [f"g{i // 3}" if i < 150 else None if i % 2 else f"single{i}" for i in range(403)]
    found = deal(spark, groups)
    check_places(found, 403)
    assert all(len({found[i][0] for i in range(g * 3, g * 3 + 3)}) == 1 for g in range(50))


def test_a_group_larger_than_a_shard_fills_few_shards(spark):
    found = deal(spark, ["hot"] * 300 + [None] * 301, shards=8)
    check_places(found, 601, shards=8)
    held = Counter(found[i][0] for i in range(300))
    assert sum(n for _, n in held.most_common(4)) >= 270  # 75 fit into a shard


def test_only_linked_rows_and_an_empty_table(spark):
    found = deal(spark, ["a"] * 10 + ["b"] * 3)
    check_places(found, 13)
    assert deal(spark, []) == {}
