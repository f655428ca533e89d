"""Find phrases whose words belong together, by exact counts of all frequent phrases.

A sample proposes phrases that are likely to be frequent. A full pass then counts these and their
negative border: phrases that were not proposed, though both the phrase without its last word and
the one without its first were. Where a phrase of the border proves frequent, longer phrases around
it may be frequent too and were not counted; further passes count those, until none is new. A
last pass counts the frequent phrases by their text, so no result hangs on a hash.

Tasks know the proposed phrases by a bitmap of their hashes, whose size is bounded. Two hashes may
share a bit; then some phrases are counted that need not be.

Defined cases: a NULL text has no words; a missing language is ``und``; repeated rows count each
time; an empty table gives empty results; other columns are ignored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecast.llm.columns import send_few_texts_at_once
from cinecast.llm.hashing import ODD, mix, word_bounds, word_hashes
from cinecast.session import Workspace

#: Lower-case A to Z, a space between words, and a line feed between pieces.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9
)
#: Most words of a phrase. The two lowest bits of a phrase's hash tell its number of words.
LONGEST = 4
#: Bytes of text in memory at once, unless a single word is longer.
STRETCH = 1 << 22
#: Hashes that a task holds before it counts them.
HELD = 1 << 22
#: One document in eight proposes phrases. There, phrases need to occur this share of their due.
SAMPLE, DUE = 1 / 8, 0.5


@dataclass
class Phrases:
    """A set of phrases as a bitmap over the highest bits of their hashes."""

    bits: np.ndarray
    width: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes >> np.uint64(64 - self.width)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1

    def __or__(self, other: Phrases) -> Phrases:
        return Phrases(self.bits | other.bits, self.width)

    def covers(self, other: Phrases) -> bool:
        return not (other.bits & ~self.bits).any()


def phrase_set(found: DataFrame | None, longest: int, width: int) -> Phrases:
    """The phrases in ``found`` of at most ``longest`` words. Only the bitmap reaches the driver."""
    bits = np.zeros(1 << (width - 3), np.uint8)
    if found is not None:
        place = F.shiftrightunsigned("phrase", 64 - width) + 1
        chosen = found.filter(F.col("phrase").bitwiseAND(3) < longest).select(place.alias("place"))
        parts = chosen.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
        )
        for row in parts.toLocalIterator():
            part = np.frombuffer(row["bits"], np.uint8)
            bits[(row["part"] - 1) * len(part) :][: len(part)] = part
    return Phrases(bits, width)


def _words_before(text: bytes, end: int) -> list[bytes]:
    """The last words before ``end`` that a phrase across it can hold."""
    first, words = text.rfind(b"\n", 0, end) + 1, []
    while end > first and len(words) < LONGEST - 1:
        begin = max(first, text.rfind(b" ", first, end) + 1)
        words += [text[begin:end]] if begin < end else []
        end = begin - 1
    return words[::-1]


def _cuts(text: bytes) -> Iterator[int]:
    """Where to cut a text between words, so that no part is longer than a stretch or a word."""
    cut = 0
    yield cut
    while len(text) - cut > STRETCH:
        after = max(text.rfind(s, cut + 1, cut + STRETCH) for s in (b" ", b"\n"))
        if after < 0:
            after = min((c for s in (b" ", b"\n") if (c := text.find(s, cut + 1)) > 0), default=len(text))
        cut = after
        yield cut
    if cut < len(text):
        yield len(text)


def stretches(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """The texts in stretches of bounded size, and how many words each repeats of the one before.

    Short texts share a stretch. Long ones are cut between words; the words before a cut are
    repeated, so that phrases across it are seen."""
    held, size = [], 0
    for text in texts:
        if len(text) > STRETCH:
            for begin, end in pairwise(_cuts(text)):
                before = _words_before(text, begin)
                yield b" ".join(before) + text[begin:end], len(before)
            continue
        held.append(text)
        size += len(text)
        if size > STRETCH:
            yield b"\n".join(held), 0
            held, size = [], 0
    if held:
        yield b"\n".join(held), 0


@dataclass
class Stretch:
    """Words of a stretch of text in one language, and the hashes of all phrases by their length."""

    lang: str
    text: bytes
    start: np.ndarray
    end: np.ndarray
    #: Per length: the hash of the phrase that starts at each word, and whether it lies in one piece.
    hashes: list[np.ndarray]
    whole: list[np.ndarray]
    new_words: int

    @classmethod
    def read(cls, lang: str, text: bytes, seen: int) -> Stretch:
        raw = np.frombuffer(text, np.uint8)
        start, end = word_bounds(raw)
        words = word_hashes(raw, start, end)
        piece = np.searchsorted(np.flatnonzero(raw == 10), start)
        seed = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
        hashes, whole, total = [], [], np.repeat(seed, len(words))
        for size in range(min(LONGEST, len(words))):
            n = len(words) - size
            total = total[:n] + words[size:] * ODD[size]
            hashes.append(mix(total) & np.uint64(~3 & (1 << 64) - 1) | np.uint64(size))
            # Phrases that end in the repeated words were met before.
            whole.append((piece[:n] == piece[size:]) & (np.arange(size, len(words)) >= seen))
        return cls(lang, text, start, end, hashes, whole, len(words) - seen)

    def in_border(self, size: int, proposed: Phrases) -> np.ndarray:
        """Phrases of ``size + 1`` words whose parts without the last and the first word are proposed."""
        part = proposed.has(self.hashes[size - 1])
        return part[:-1] & part[1:]

    def phrases(self, where: np.ndarray, size: int) -> list[str]:
        """The words of the chosen phrases, with a space between."""
        bounds = zip(self.start[where].tolist(), self.end[where + size].tolist(), strict=True)
        return [b" ".join(self.text[a:b].split()).decode() for a, b in bounds]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[Stretch]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for text, seen in stretches([t.encode().translate(PLAIN) for t in texts]):
                yield Stretch.read(lang, text, seen)


def _count_hashes(batches: Iterator[pd.DataFrame], proposed: Phrases, before: Phrases | None) -> Iterator[pd.DataFrame]:
    """Counts of the proposed phrases and their border, without those that ``before`` had counted."""
    held, size = [], 0

    def counted() -> pd.DataFrame:
        hashes, rows = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"phrase": hashes.view(np.int64), "rows": rows})

    for stretch in _read(batches):
        for length, (hashes, chosen) in enumerate(zip(stretch.hashes, stretch.whole, strict=True)):
            if length:
                chosen = chosen & stretch.in_border(length, proposed)
                if before is not None:
                    chosen &= ~stretch.in_border(length, before)
            elif before is not None:
                continue
            held.append(hashes[chosen])
            size += len(held[-1])
        if size > HELD:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _count_texts(batches: Iterator[pd.DataFrame], frequent: Phrases) -> Iterator[pd.DataFrame]:
    """Counts of the frequent phrases by their text, and of all words under an empty phrase."""
    for stretch in _read(batches):
        yield pd.DataFrame({"lang": [stretch.lang], "phrase": [""], "rows": [stretch.new_words]})
        for size, (hashes, whole) in enumerate(zip(stretch.hashes, stretch.whole, strict=True)):
            where = np.flatnonzero(whole & frequent.has(hashes))
            found = pd.Series(stretch.phrases(where, size), dtype=object).value_counts()
            yield pd.DataFrame({"lang": stretch.lang, "phrase": found.index, "rows": found.to_numpy()})


def _closed(texts: DataFrame, least: float, proposed: Phrases, longest: int, work: Workspace, name: str) -> DataFrame:
    """Hashes of all phrases of at most ``longest`` words that occur ``least`` times.

    Counts what is proposed and its border, proposes what proved frequent there, and goes on until
    that adds nothing."""
    before, found = None, None
    for step in range(longest + 1):
        count = partial(_count_hashes, proposed=proposed, before=before)
        rows = texts.mapInPandas(count, "phrase bigint, rows bigint")
        frequent = rows.groupBy("phrase").agg(F.sum("rows").alias("rows")).filter(F.col("rows") >= least)
        frequent = work.save(frequent.select("phrase"), f"{name}_{step}")
        found = frequent if found is None else found.union(frequent)
        new = phrase_set(frequent, longest - 1, proposed.width)
        if proposed.covers(new):
            break
        before, proposed = proposed, proposed | new
    return found


def frequent_phrases(docs: DataFrame, work: Workspace, least: int = 30) -> DataFrame:
    """``lang``, ``phrase`` and ``rows``, how often it occurs, of all phrases with ``least`` or more.

    The empty phrase of a language has its number of words."""
    send_few_texts_at_once(docs)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    due = max(2, least * SAMPLE * DUE)
    # About 64 bits a document, but 16 MB at most: more phrases are then counted than need be.
    width = min(27, max(16, (64 * docs.count()).bit_length()))
    sample = _closed(texts.sample(SAMPLE, 7), due, phrase_set(None, 0, width), LONGEST - 1, work, "sample")
    frequent = _closed(texts, least, phrase_set(sample, LONGEST - 1, width), LONGEST, work, "frequent")
    count = partial(_count_texts, frequent=phrase_set(frequent, LONGEST, width))
    rows = texts.mapInPandas(count, "lang string, phrase string, rows bigint").groupBy("lang", "phrase")
    counted = rows.agg(F.sum("rows").alias("rows")).filter((F.col("rows") >= least) | (F.col("phrase") == ""))
    return work.save(counted, "phrases")


def _part(first: int | Column, size: int | Column) -> Column:
    return F.concat_ws(" ", F.slice("words", first, size))


def collocations(phrases: DataFrame, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases per language whose parts occur least without each other.

    A phrase of ``a`` occurrences is cut where ``2000000 * a / (l + r)`` is lowest, ``l`` and ``r``
    being the occurrences of its two parts. A phrase goes if a longer one around it occurs at
    least ``covered`` percent as often."""
    words = phrases.filter("phrase <> ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    longer = words.filter("size > 1")

    # Exact: a count below 10^19 times two million has at most 26 digits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("rows").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("rows").alias("r"))
    cuts = longer.select("lang", "phrase", "words", "size", F.col("rows").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    sizes = F.filter(F.sequence(F.lit(2), F.greatest(F.col("size") - 1, F.lit(2))), lambda n: n < F.col("size"))
    inner = F.flatten(
        F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _part(i, n)))
    )
    around = longer.select("lang", "rows", F.explode(inner).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("rows").alias("around"))

    wide = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = phrases.filter("phrase = ''").select("lang", F.col("rows").alias("n"))
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .filter(~F.coalesce(wide, F.lit(False)))
        .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
