"""Pack tokenized documents into as few training sequences as possible.

``token_pieces`` turns documents into token ids and cuts those longer than a sequence.
``with_sequences`` places pieces by minimum bin slack: for each sequence a subset-sum search
over the available lengths, held as bits of one integer, finds the fullest combination. As
only lengths matter, the search runs on their histogram, which has at most one row per
length, and each combination is repeated while its lengths last. The plan is then applied to
all pieces by their position among pieces of equal length.

Defined cases: NULL and empty texts become one piece holding the end token; repeated rows are
packed as often as they occur; an empty table gives an empty table; columns named like a result are replaced."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinecast.llm.columns import gapless_positions, send_few_texts_at_once

END_TOKEN = 1
IDS = np.dtype("<u4")
#: Characters that ``str.split`` takes for white space and tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words of these letters are looked up without having the tokenizer prepare their text.
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(c for c in map(chr, range(0xC0, 0x180)) if c.isalpha())
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class KnownWords(dict):
    """Token ids of words as bytes, found once per word.

    When there are too many, only those met since the last time are kept at hand."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 300_000):
        super().__init__()
        self.tokenizer, self.limit, self.older = tokenizer, limit, {}
        pieces = {c: self._split(c) for c in _LETTERS}
        self.letters = {ord(c): found[0] for c, found in pieces.items() if len(found) == 1}
        self.plain = frozenset(map(chr, self.letters))

    def _split(self, text: str) -> list[str]:
        """What the vocabulary looks up for a text: its parts, in the vocabulary's own alphabet."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        found = self.older.get(word)
        if found is None:
            found = self._ids(word)
        self[word] = found
        return found

    def _ids(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if not stem or not self.plain.issuperset(stem):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, IDS).tobytes()
        if stem != word:
            found = self.get(stem) or self.older.get(stem) or self._ids(stem)
            return found + self[word[len(stem) :]]
        tokens = self.tokenizer.model.tokenize(stem if stem.isascii() else stem.translate(self.letters))
        return b"".join([token.id.to_bytes(IDS.itemsize, "little") for token in tokens])


def encoder(spec: str) -> Callable[[str], bytes]:
    """A function from text to its token ids, as little-endian 32-bit integers.

    ``spec`` is the content of a tokenizer file. Where the vocabulary lower-cases text and drops
    white space, each distinct word is tokenized once; others encode each text whole."""
    tokenizer = Tokenizer.from_str(spec)
    special = [t["content"] for t in json.loads(spec).get("added_tokens") or ()]
    whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, IDS).tobytes()
    probe = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("On,", "a", "on, \n a")]
    if probe[0] + probe[1] != probe[2]:
        return whole
    known = KnownWords(tokenizer)

    def encode(text: str) -> bytes:
        if any(s in text for s in (*special, *_SEPARATORS)):
            return whole(text)
        # bytes.lower touches A to Z only; the tokenizer lower-cases the rest by its own rules.
        words = text.encode().lower().decode().split()
        return b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, key: str = "doc_id") -> DataFrame:
    """One row per piece of a document: ``key``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers; each document ends with token 1."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    send_few_texts_at_once(docs)
    end = np.array([END_TOKEN], IDS).tobytes()
    size = capacity * IDS.itemsize

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoder_of(spec.value)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                rows = []
                for name, text in zip(part[key], part["text"], strict=True):
                    ids = encode(text or "") + end
                    rows += [
                        (name, n, at // IDS.itemsize, min(size, len(ids) - at) // IDS.itemsize, ids[at : at + size])
                        for n, at in enumerate(range(0, len(ids), size))
                    ]
                yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids"]).astype({key: object})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary"
    return docs.select(key, "text").mapInPandas(cut, schema)


_ENCODERS: dict[int, Callable[[str], bytes]] = {}


def _encoder_of(spec: str) -> Callable[[str], bytes]:
    """The encoder of a Python worker; tasks that follow each other share its known words."""
    if hash(spec) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[hash(spec)] = encoder(spec)
    return _ENCODERS[hash(spec)]


def fullest(available: dict[int, int], room: int) -> Counter:
    """The lengths, each used at most as often as available, whose sum comes closest to ``room``.

    Bit ``s`` of an integer says that some combination sums to ``s``; a length shifts the bits.
    Long pieces are tried first, which keeps short ones to fill later gaps."""
    full, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((k for k in available if k <= room), reverse=True):
        left, times = min(available[length], room // length), 1
        while left > 0:
            times = min(times, left)
            steps.append((reached, length, times))
            reached |= (reached << length * times) & full
            left, times = left - times, times * 2
        if reached >> room:
            break
    total, used = reached.bit_length() - 1, Counter()
    for before, length, times in reversed(steps):
        if not before >> total & 1:
            used[length] += times
            total -= length * times
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Combinations of lengths and how many sequences use each, covering all ``counts``."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        combination = fullest(others, capacity - longest) + Counter({longest: 1})
        repeats = min(left[length] // times for length, times in combination.items())
        plan.append((repeats, combination))
        for length, times in combination.items():
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
    return plan


def _lookup(plan: list[tuple[int, Counter]]) -> tuple[np.ndarray, ...]:
    """The plan by length and position: where runs start, their first sequence, and the offset."""
    taken, runs, sequence = Counter(), [], 0
    for repeats, combination in plan:
        offset = 0
        for length, times in combination.items():
            for _ in range(times):
                runs.append((length, taken[length], sequence, offset))
                taken[length] += repeats
                offset += length
        sequence += repeats
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 4).T)


def with_sequences(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place in its sequence.

    ``length`` must lie between 1 and ``capacity``; ``order`` names columns that tell pieces
    apart."""
    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    runs = _lookup(plan_sequences({r["length"]: r["count"] for r in lengths}, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        of_length, first, sequence, offset = shared.value
        key = (of_length << 44) + first
        at = np.searchsorted(key, (length.to_numpy() << 44) + nth.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + nth.to_numpy() - first[at], "offset": offset[at]})

    placed = F.pandas_udf(place, "sequence_id bigint, offset bigint")
    pieces = pieces.drop("sequence_id", "offset")
    return (
        gapless_positions(pieces, ["length"], order, "_nth")
        .withColumn("_place", placed("length", "_nth"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )
