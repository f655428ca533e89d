"""Find lines that several documents share, and keep each in one document only.

A line's key is the line without white space at its ends, with A to Z in lower case. Hashes of
the keys are dealt out by range and sorted by document and position, so that each task reads its
keys as a stream and meets a key's first document first. All lines of later documents go. A very
common key may cover many ranges; a task cannot know whether the first document that it sees of
its first key is the first of all, so it leaves that one to a comparison of the tasks' edges.

The result is a small bitmap of kept lines per document instead of its text. ``kept_lines``
applies it.

Defined cases: a NULL text is one empty line; short keys are always kept; a line repeated within
its first document stays there each time; rows that share an id count as one document, and a
missing id counts as the largest; an empty table gives an empty table."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.llm.columns import send_few_texts_at_once
from cinecast.operators.joins import broadcast_if_small
from cinecast.session import Workspace

SPACES = b" \t\n\x0b\x0c\r"
#: A missing id, as the largest one.
UNNAMED = (1 << 63) - 1
LINE = "line bigint, line_too bigint, doc bigint, mark bigint, position int"


def line_key(line: bytes, shortest: int) -> bytes | None:
    """What lines are compared by, or None for a key of fewer than ``shortest`` characters."""
    key = line.strip(SPACES).lower()  # bytes.lower touches A to Z only
    # A character takes at most four bytes, so most lines need no decoding.
    if len(key) >= 4 * shortest or (len(key) >= shortest and len(key.decode()) >= shortest):
        return key
    return None


def _keyed_lines(texts: DataFrame, shortest: int) -> DataFrame:
    """Two hashes of the key, document and position of every line that is long enough."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, positions, sizes = [], [], []
            for text in batch["text"]:
                before = len(positions)
                for position, line in enumerate(text.encode().split(b"\n")):
                    if (key := line_key(line, shortest)) is not None:
                        hashes.append(blake2b(key, digest_size=16).digest())
                        positions.append(position)
                sizes.append(len(positions) - before)
            both = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            held = {name: np.repeat(batch[name].to_numpy(), sizes) for name in ("doc", "mark")}
            yield pd.DataFrame({"line": both[:, 0], "line_too": both[:, 1], **held, "position": positions})

    send_few_texts_at_once(texts)
    return texts.mapInPandas(lines, LINE)


#: What a task says of a line: it goes, it may go, or it is the task's last key and no line to drop.
GOES, MAY_GO, EDGE = 0, 1, 2


def _later_holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sorted lines, those whose key an earlier document in the task holds.

    Lines in the first document of the task's first key may go, as an earlier task can hold that
    key too. The edge row names the first document that the task saw of its last key."""
    first_key = last_key = None
    holder = 0
    for rows in batches:
        if not len(rows):
            continue
        keys, doc = rows[["line", "line_too"]].to_numpy(), rows["doc"].to_numpy()
        starts = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
        holders = doc[starts]
        if first_key is None:
            first_key = keys[0].copy()
        elif (keys[0] == last_key).all():
            holders[0] = holder
        goes = doc > holders[np.cumsum(starts) - 1]
        may_go = ~goes & (keys == first_key).all(axis=1)
        last_key, holder = keys[-1].copy(), holders[-1]
        yield rows.assign(kind=np.where(goes, GOES, MAY_GO))[goes | may_go]
    if last_key is not None:
        yield pd.DataFrame([(*last_key, holder, 0, 0, EDGE)], columns=["line", "line_too", "doc", "mark", "position", "kind"])


def _packed(dropped: pd.Series) -> pd.Series:
    """Compressed bits, set for the lines that stay; lines after the last bit stay too."""

    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones((positions.max() // 8 + 1) * 8, np.uint8)
        keep[positions] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(text: str | None, keep: bytes | None) -> str:
        if text is None or keep is None:
            return text or ""
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
        lines = text.split("\n")
        return "\n".join([line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :])

    return pd.Series([cut(*row) for row in zip(text, keep, strict=True)], dtype=object)


def kept_lines(text: Column, keep: Column) -> Column:
    """The text without the lines that its bitmap drops; the whole text where there is no bitmap."""
    return F.pandas_udf(_kept, "string")(text, keep)


def text_mark(text: Column) -> Column:
    """A hash that tells texts apart which share a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def with_line_bitmaps(docs: DataFrame, work: Workspace, shortest: int = 10, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``keep``, the bitmap of lines that stay.

    ``keep`` is NULL where all lines do. Keys of fewer than ``shortest`` characters always stay."""
    doc = F.coalesce(F.col(key).cast("bigint"), F.lit(UNNAMED))
    text = F.coalesce("text", F.lit(""))
    lines = _keyed_lines(docs.select(doc.alias("doc"), text_mark(text).alias("mark"), text.alias("text")), shortest)
    order = ["line", "line_too", "doc", "mark", "position"]
    dealt = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = work.save(dealt.mapInPandas(_later_holders, f"{LINE}, kind int"), "later_holders")

    # At most one row per task, and one document's lines per task to compare with it.
    edges = found.filter(F.col("kind") == EDGE).groupBy("line", "line_too").agg(F.min("doc").alias("holder"))
    unsure = found.filter(F.col("kind") == MAY_GO).join(broadcast_if_small(edges), ["line", "line_too"])
    place = ["doc", "mark", "position"]
    dropped = found.filter(F.col("kind") == GOES).select(place).union(unsure.filter("holder < doc").select(place))
    packed = F.pandas_udf(_packed, "binary")
    bitmaps = (
        dropped.groupBy("doc", "mark")
        .agg(F.collect_set("position").alias("dropped"))
        .select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"), F.size("dropped").cast("bigint").alias("n_dropped"), packed("dropped").alias("keep"))
    )
    bitmaps = broadcast_if_small(work.save(bitmaps, "bitmaps"))
    plain = docs.drop("n_lines", "n_dropped", "keep")
    marked = plain.withColumns({"_doc": doc, "_mark": text_mark(F.col("text"))})
    return marked.join(bitmaps, ["_doc", "_mark"], "left").select(
        *plain.columns,
        F.size(F.split(text, "\n")).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
        "keep",
    )
