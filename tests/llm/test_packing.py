import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinecast.llm import packing
from tests.llm.support import documents, words

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
with open(FILE, encoding="utf-8") as file:
    SPEC = file.read()
WHOLE = Tokenizer.from_str(SPEC)
ENCODE = packing.encoder(SPEC)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZ éǺ'str.,!\n\t\x1c\x85\xa0😀12ΣİK")))
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    assert np.frombuffer(ENCODE(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(max_codepoint=0x200), max_size=8), max_size=5))
def test_accented_words_get_the_ids_of_the_whole_text(found):
    text = " ".join(found)
    assert np.frombuffer(ENCODE(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_words_in_use_stay_known_when_there_are_too_many(monkeypatch):
    looked_up = Counter()
    ids = packing.KnownWords._ids
    monkeypatch.setattr(packing.KnownWords, "_ids", lambda self, word: looked_up.update([word]) or ids(self, word))
    known = packing.KnownWords(WHOLE, limit=10)
    for i in range(200):
        assert known["often"] == ids(known, "often") and known[f"once{i}"]
    assert looked_up["often"] == 1 and len(known) <= 10 and len(known.older) <= 10


def test_other_vocabularies_encode_texts_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = packing.encoder(file.read())
    expected = Tokenizer.from_file(path).encode("A  b, c\n", add_special_tokens=False).ids
    assert np.frombuffer(encode("A  b, c\n"), "<u4").tolist() == expected


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=8), st.integers(0, 60))
def test_fullest_combination_is_the_best_there_is(available, room):
    used = packing.fullest(available, room)
    sums = {0}
    for length, count in available.items():
        sums = {s + length * k for s in sums for k in range(count + 1)}
    assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)
    assert all(n <= available[k] for k, n in used.items())


def test_pieces_fill_sequences_without_gaps(spark):
    rng = random.Random(6)
    texts = [None, "", "a", *(words(rng, int(rng.lognormvariate(3, 1))) for _ in range(400)), words(rng, 900)]
    pieces = packing.token_pieces(documents(spark, texts), FILE, 64)
    rows = packing.with_sequences(pieces, 64, ["doc_id", "piece"]).collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(ids[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        expected = WHOLE.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[i], "<u4").tolist() == expected
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_repeated_rows_and_an_empty_table(spark):
    lengths = spark.createDataFrame([(1, 0, 30)] * 5, "doc_id bigint, piece int, length bigint")
    placed = packing.with_sequences(lengths, 64, ["doc_id", "piece"]).collect()
    assert Counter(Counter(r["sequence_id"] for r in placed).values()) == {2: 2, 1: 1}
    assert packing.with_sequences(lengths.limit(0), 64, ["doc_id", "piece"]).count() == 0
