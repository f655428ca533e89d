"""Find documents whose sets of word shingles are nearly equal, exactly, at any corpus size.

Jaccard distance is a metric, so a document's distances to a few pivots bound its distance to any
other. Unrelated texts, however, share no shingles and all lie at distance 1 of any pivot. The first
regions therefore come from shingles: among the smallest hashes of two linked sets a known number is
common, and so is one of the rarest of these. The first holder of each rare shingle is the pivot of a
region with all other holders. Every link lies within a region, and popular passages hardly make any.

A region that is too large for one task first loses the documents that cannot link to any other there, as
too few of their shingles occur twice. What is left is cut by further pivots. Each document goes to the region of
its nearest pivot, and boundary documents are copied to the regions of all pivots within a window that
follows from the triangle inequality. This repeats until all regions are small enough to compare
directly. Documents linked to each other through pivots need no comparison among themselves, so the
dense core of a family of copies is split without being copied. Equal sets are joined beforehand.

Defined cases: NULL and blank texts have no shingles and no links; a text with fewer words than a
shingle counts as one shingle; rows that share an id count as one document with the links of all."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecast.llm.columns import send_few_texts_at_once
from cinecast.llm.hashing import ODD, mix, word_bounds, word_hashes
from cinecast.operators.components import connected_components
from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace

#: Rows of a region that one task compares at once.
CELL = 256
#: Pivots that cut a larger region.
PIVOTS = 256
#: How many times its rows a region may take up once it is cut; beyond that it stays whole.
COPIES = 1.5
#: Characters of a region whose shingles one task counts at once.
COUNTED = 1 << 24


@dataclass(frozen=True)
class Similarity:
    """Sets link when ``least`` percent of their union is common; a shingle has ``words`` words."""

    words: int = 5
    least: int = 80

    def linked(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * common >= self.least * (a + b - common)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The text's set of shingles as sorted 64-bit hashes."""
    # bytes.lower touches A to Z only.
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    hashed = word_hashes(raw, *word_bounds(raw))
    if not len(hashed):
        return hashed
    size = min(words, len(hashed))
    total = np.full(len(hashed) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashed[i : len(hashed) - size + 1 + i] * ODD[i]
    return np.unique(mix(total))


def set_hashes(found: np.ndarray) -> tuple[int, int]:
    """Two hashes that tell sets apart."""
    return tuple(int(mix(found + k).sum().astype(np.int64)) for k in ODD[:2])


def sampled_keys(found: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, int]:
    """The set's smallest hashes, and how many of them any linked set's smallest hashes share.

    A linked set has at least ``least`` percent of this one. So among the smallest
    ``size - least * size + extra`` hashes of both, ``extra`` are common; the smaller of the two sets
    may have a smaller ``extra``."""
    size = len(found)
    extra = max(1, size // 10)
    kept = size - -(-size * similarity.least // 100) + extra
    return found[:kept], max(1, size * similarity.least // 100 // 10)


PROFILE = "id bigint, n_shingles bigint, same bigint, same_too bigint, keys array<bigint>, common int"


def _profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per document: set size, two hashes of the set, its sampled keys and their needed overlap.

    Of equal sets in a batch only the one with the smallest id gives keys."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (batch.iloc[i : i + 1000] for batch in batches for i in range(0, len(batch), 1000))
        for part in parts:
            rows, seen = [], set()
            part = part.sort_values("id")
            for name, text in zip(part["id"], part["text"], strict=True):
                found = shingles(text, similarity.words)
                same = set_hashes(found)
                keys, common = sampled_keys(found, similarity)
                rows.append((name, len(found), *same, keys.view(np.int64)[: 0 if same in seen else None], common))
                seen.add(same)
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "same", "same_too", "keys", "common"])

    send_few_texts_at_once(docs)
    return docs.mapInPandas(profile, PROFILE)


def _rare_holders(sampled: DataFrame, work: Workspace) -> DataFrame:
    """Holders ``a`` of rare keys, with the first holder ``b`` of each.

    Documents whose sampled ``keys`` have enough in ``common`` share one of these, and so a first holder.

    With a document's keys in order of frequency, two such documents have a common one among
    their first ``size - common + 1``. Keys that no other document has come first and link nothing.
    So a document keeps keys only if it shares many, and popular passages hardly link any."""
    size = F.size("keys")
    rows = sampled.select(
        "id", (size - F.col("common") + 1).alias("prefix"), size.alias("size"), F.explode("keys").alias("key")
    )
    holders = rows.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    own = Window.partitionBy("id")
    ranked = rows.join(holders, "key").withColumns(
        {
            "place": F.row_number().over(own.orderBy("holders", "key")),
            "alone": F.col("size") - F.count(F.lit(1)).over(own),
        }
    )
    rare = work.save(ranked.filter(F.col("alone") + F.col("place") <= F.col("prefix")).select("id", "key"), "rare_keys")
    first = rare.groupBy("key").agg(F.min("id").alias("first"))
    linked = rare.join(first, "key").filter("id <> first")
    return linked.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()


def _common(sets: list[np.ndarray], others: int) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles each set shares with each of the first ``others``, and the sets' sizes.

    They are counted by products of 0/1 matrices over slices of the shared shingles."""
    sizes = np.array([len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    number = np.cumsum(counts > 1) - 1
    owner, codes = owner[shared], number[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    common = np.zeros((len(sets), others), np.float32)
    width = 8192
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        here = slice(*np.searchsorted(codes, [first, first + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[here], codes[here] - first] = 1
        common += held @ held[:others].T
    return common.astype(np.int64), sizes


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Enough of the links in a square matrix to connect all that are linked."""
    left = set(range(len(linked)))
    while left:
        queue = [left.pop()]
        while queue:
            i = queue.pop()
            for j in [int(j) for j in np.flatnonzero(linked[i]) if int(j) in left]:
                left.discard(j)
                queue.append(j)
                yield i, j


def join_cells(cells: DataFrame, similarity: Similarity) -> DataFrame:
    """Links ``a``, ``b`` that connect what is linked within each ``cell`` of rows with ``node`` and ``text``."""
    tasks = max(1, cells.count() // (2 * CELL))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, cell in rows.groupby("cell"):
            names = cell["node"].to_numpy()
            common, sizes = _common([shingles(t, similarity.words) for t in cell["text"]], len(cell))
            linked = similarity.linked(common, sizes[:, None], sizes[None, :])
            links += [(names[i], names[j]) for i, j in _forest(linked)]
        return pd.DataFrame(links, columns=["a", "b"])

    dealt = cells.withColumn("task", F.pmod(F.xxhash64("cell"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(join, "a bigint, b bigint")


def _place(rows: pd.DataFrame, pivots: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    """Links of some rows of a region to its pivots, and the rows' places in the next regions.

    ``open`` rows may still have links that are not known. All others of a region are connected to
    each other: through the largest group of linked pivots at first, through earlier ones later."""
    pivots = pivots.sort_values("node")
    names = pivots["node"].to_numpy()
    chosen = set(zip(names, pivots["text"], strict=True))
    rows = rows[[row not in chosen for row in zip(rows["node"], rows["text"], strict=True)]]
    count = len(names)
    found = [shingles(t, similarity.words) for t in [*pivots["text"], *rows["text"]]]
    common, sizes = _common(found, count)
    linked = similarity.linked(common, sizes[:, None], sizes[None, :count])
    distance = 1 - common / (sizes[:, None] + sizes[None, :count] - common)

    group = np.arange(count)
    tree = list(_forest(linked[:count]))
    for i, j in tree:
        group[group == group[j]] = group[i]
    links = [(names[i], names[j]) for i, j in tree] if pivots["chunk"].iloc[0] == 0 else []
    if pivots["closed"].iloc[0]:
        core = np.isin(group, group[~pivots["open"].to_numpy()])
    else:
        core = group == np.bincount(group).argmax()

    out = []
    reach = 2 * (1 - similarity.least / 100) + 1e-9
    for node, text, is_open, near, far in zip(
        rows["node"], rows["text"], rows["open"], linked[count:], distance[count:], strict=True
    ):
        links += [(node, names[np.flatnonzero(near & (group == g))[0]]) for g in np.unique(group[near])]
        home = int(far.argmin())
        still_open = bool(is_open) and not (near & core).any()
        homes = np.flatnonzero(far <= far[home] + reach).tolist() if still_open else [home]
        out.append((node, None, text, still_open, homes))
    out += [(a, b, None, None, None) for a, b in links]
    return pd.DataFrame(out, columns=["node", "other", "text", "open", "homes"]).astype({"other": "Int64"})


def _cut(large: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare regions with pivots: links as ``node``, ``other``, and rows with the pivots whose ``homes`` they join.

    Two linked documents x and y, of which x is open, meet in the region of y's nearest pivot p: with
    q nearest to x and r the largest distance of a link, d(x, p) <= r + d(y, p) <= r + d(y, q) <= 2r + d(x, q).
    Pivots have met every document of their region and leave. A region is dealt to tasks in chunks."""
    own = Window.partitionBy("region").orderBy(F.desc("open"), F.xxhash64("region", "node"))
    chosen = large.withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= PIVOTS).drop("rank")
    chunks = F.ceil(F.col("rows") / (2 * CELL)).cast("int")
    dealt = large.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
    pivots = chosen.withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    pivots = pivots.toDF(*(f"pivot_{name}" for name in pivots.columns))  # both sides come from one table

    def place(rows: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        pivots = pivots.rename(columns=lambda name: name.removeprefix("pivot_"))
        return _place(rows, pivots, similarity).assign(region=pivots["region"].iloc[0])

    schema = "node bigint, other bigint, text string, open boolean, homes array<int>, region bigint"
    beside = pivots.groupBy("pivot_region", "pivot_chunk")
    return dealt.groupBy("region", "chunk").cogroup(beside).applyInPandas(place, schema)


def _next_regions(placed: DataFrame) -> DataFrame:
    """Rows in the regions of their pivots.

    Where most rows lie near many pivots, cutting would only copy them. Such a region stays whole and
    is compared with further pivots, which leave it in their turn, open rows first."""
    rows = placed.filter("other IS NULL")
    cut = (F.sum(F.size("homes")) <= COPIES * F.count(F.lit(1))).alias("cut")
    regions = broadcast_if_small(rows.groupBy("region").agg(cut))
    home = F.explode(F.when(F.col("cut"), F.col("homes")).otherwise(F.array(F.lit(-1)))).alias("home")
    rows = rows.join(regions, "region").select("node", "text", "open", "region", home)
    return rows.withColumn("region", F.xxhash64("region", "home")).drop("home")


def region_sets(large: DataFrame, similarity: Similarity) -> DataFrame:
    """The shingles of each text of a region, packed into one row per text.

    Those of regions with much text are dealt into ``slice``s, the same shingle always into the same one."""
    slices = (F.sum(F.length("text")) / COUNTED).cast("int") + 1
    sizes = broadcast_if_small(large.groupBy("region").agg(slices.alias("slices")))
    rows = large.select("region", "node", "text", F.xxhash64("text").alias("row")).join(sizes, "region")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                found = shingles(row.text, similarity.words)
                part = found % np.uint64(row.slices)
                for i in range(row.slices):
                    out.append((row.region, i, row.node, row.row, len(found), found[part == i].tobytes()))
            yield pd.DataFrame(out, columns=["region", "slice", "node", "row", "size", "keys"])

    return rows.mapInPandas(packed, "region bigint, slice int, node bigint, row bigint, size bigint, keys binary")


def _count_alone(sets: pd.DataFrame) -> pd.DataFrame:
    """How many shingles of each set no other set holds."""
    found = [np.frombuffer(keys, np.uint64) for keys in sets["keys"]]
    _, first, counts = np.unique(np.concatenate(found), return_index=True, return_counts=True)
    ends = np.cumsum([len(f) for f in found])
    owners = np.searchsorted(ends, first[counts == 1], side="right")
    return sets[["region", "node", "row", "size"]].assign(alone=np.bincount(owners, minlength=len(sets)))


def _linkable(large: DataFrame, similarity: Similarity, work: Workspace, name: str) -> DataFrame:
    """Rows of each region that may link to another one there.

    Of a set, only the shingles that another set of the region holds can be common. With ``shared`` of
    these, ``alone`` others, and no set smaller than ``smallest``, a union has at least
    ``alone + max(smallest, shared)`` shingles for ``shared`` common ones."""
    schema = "region bigint, node bigint, row bigint, size bigint, alone bigint"
    counted = region_sets(large, similarity).groupBy("region", "slice").applyInPandas(_count_alone, schema)
    sets = counted.groupBy("region", "node", "row").agg(F.max("size").alias("size"), F.sum("alone").alias("alone"))
    sets = work.save(sets, name)
    smallest = sets.groupBy("region").agg(F.min("size").alias("smallest"))
    shared = F.col("size") - F.col("alone")
    linkable = 100 * shared >= similarity.least * (F.col("alone") + F.greatest("smallest", shared))
    kept = sets.join(broadcast_if_small(smallest), "region").filter(linkable).select("region", "node").distinct()
    kept = work.save(kept, f"{name}_kept")
    return large.select("region", "node", "text", "open").join(broadcast_if_small(kept), ["region", "node"])


def region_links(regions: DataFrame, texts: DataFrame, similarity: Similarity, work: Workspace) -> DataFrame:
    """Links ``a``, ``b`` that connect all linked documents of each ``region`` of ``node`` rows."""

    def sized(members: DataFrame) -> DataFrame:
        closed = (~F.min("open")).alias("closed")
        sizes = members.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.max("open").alias("any"), closed)
        return members.join(broadcast_if_small(sizes.filter("any").drop("any")), "region")

    small, large = F.col("rows") <= CELL, F.col("rows") > CELL
    members = work.save(sized(regions.withColumn("open", F.lit(True))), "regions")
    rows = texts.join(broadcast_if_small(members), "node")
    cells, links, level = [rows.filter(small)], [], 0
    while not members.filter(large).isEmpty():
        crowded = rows.filter(large) if level else work.save(rows.filter(large), "crowded")
        linkable = sized(work.save(_linkable(crowded, similarity, work, f"sets_{level}"), f"linkable_{level}"))
        cells.append(linkable.filter(small))
        if linkable.filter(large).isEmpty():
            break
        placed = work.save(_cut(linkable.filter(large), similarity), f"cut_{level}")
        links.append(placed.filter("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
        members = rows = sized(work.save(_next_regions(placed), f"regions_{level}"))
        cells.append(rows.filter(small))
        level += 1
    cells = [part.select(F.col("region").alias("cell"), "node", "text") for part in cells]
    found = join_cells(reduce(DataFrame.union, cells), similarity)
    return reduce(DataFrame.union, links, found)


def similar_groups(docs: DataFrame, similarity: Similarity, work: Workspace, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    texts = docs.select(F.col(key).cast("bigint").alias("id"), "text")
    profiles = work.save(_profiles(texts, similarity), "profiles")
    equal = ["same", "same_too"]
    copied = profiles.filter("n_shingles > 0").groupBy(*equal)
    copied = copied.agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copied = broadcast_if_small(work.save(copied.drop("last"), "copied"))
    node = F.when(F.col("n_shingles") > 0, F.coalesce("first", "id"))
    nodes = profiles.join(copied, equal, "left").withColumn("node", node)

    holders = work.save(_rare_holders(nodes.filter("node = id").select("id", "keys", "common"), work), "holders")
    pivots = holders.select(F.col("b").alias("region"), F.col("b").alias("node")).distinct()
    regions = holders.select(F.col("b").alias("region"), F.col("a").alias("node")).union(pivots)
    found = work.save(region_links(regions, texts.withColumnRenamed("id", "node"), similarity, work), "links")
    groups = connected_components(found, work, "group")
    return nodes.join(groups, "node", "left").select(
        F.col("id").alias(key),
        F.col("n_shingles"),
        F.coalesce("component", "node", "id").alias("component_id"),
    )
