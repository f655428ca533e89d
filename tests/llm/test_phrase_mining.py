import random
import re
from collections import Counter

import pytest

from cinecast.llm import phrase_mining
from cinecast.llm.phrase_mining import collocations, frequent_phrases
from cinecast.session import Workspace
from tests.llm.support import documents


def pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [[w for w in re.split("[ \t]+", p) if w] for p in re.split("[.,;:!?\n-\r]", lower)]


def brute(rows, least, top=2000, covered=80):
    """All phrases counted one by one, then cut, filtered and ranked."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for words in pieces(text):
            totals[lang] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= least}
        ranked = []
        for phrase, a in frequent.items():
            k = len(phrase)
            around = [n for p, n in frequent.items() if len(p) > k and any(p[i : i + k] == phrase for i in range(len(p) - k + 1))]
            if k == 1 or any(100 * n >= covered * a for n in around):
                continue
            cuts = [(2_000_000 * a // (found[phrase[:i]] + found[phrase[i:]]), i) for i in range(1, k)]
            score, cut = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(n=1500):
    """Words of falling frequency, fixed phrases, and every kind of separator."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "été", "a-b", "x\x1fy"]
    fixed = ["New York City Hall", "in spite of", "ad hoc", "a b a b", "a a a a a"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ; ", "\r", "\x0b"]
    rows = []
    for _ in range(n):
        words = [
            rng.choice(fixed) if rng.random() < 0.1 else vocabulary[int(rng.paretovariate(0.7)) % 305] for _ in range(rng.randrange(60))
        ]
        rows.append((rng.choice(["en", "en", "en", "fr", None]), "".join(w + rng.choice(gaps) for w in words)))
    return rows + [("en", None), (None, ""), ("de", "nur ein Satz")]


def table(spark, rows):
    return documents(spark, [t for _, t in rows], langs=[lang for lang, _ in rows])


@pytest.mark.parametrize("stretch", [1 << 22, 300])
def test_collocations_equal_brute_force(spark, monkeypatch, stretch):
    rows = made_up_rows()
    longest = " ".join(t for _, t in rows[:200] if t)
    rows.append(("en", longest + "x" * 5000 + " " + longest.replace("\n", " ")))
    if stretch < 1000:  # counted here, as workers would not see the smaller stretch
        monkeypatch.setattr(phrase_mining, "STRETCH", stretch)
        found = Counter()
        for lang, text in rows:
            for part, seen in phrase_mining.stretches([(text or "").encode().translate(phrase_mining.PLAIN)]):
                read = phrase_mining.Stretch.read(lang or "und", part, seen)
                for size, whole in enumerate(read.whole):
                    found.update((lang or "und", p) for p in read.phrases(whole.nonzero()[0], size))
        expected = Counter()
        for lang, text in rows:
            for words in pieces(text):
                expected.update((lang or "und", " ".join(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
        assert found == expected
        return
    phrases = frequent_phrases(table(spark, rows), Workspace.fresh(spark, "test"), least=10)
    assert sorted(map(tuple, collocations(phrases, top=50).collect())) == brute(rows, 10, top=50)


def test_phrases_that_the_sample_missed_are_found(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "SAMPLE", 0.0)
    rows = made_up_rows(300)
    phrases = frequent_phrases(table(spark, rows), Workspace.fresh(spark, "test"), least=5)
    assert sorted(map(tuple, collocations(phrases).collect())) == brute(rows, 5)


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9 * 10**18
    rows = [("en", "", big), ("en", "a", big), ("en", "b", big - 1), ("en", "a b", big - 2)]
    found = collocations(spark.createDataFrame(rows, "lang string, phrase string, rows bigint")).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", big - 2, big, big - 1, big, 2_000_000 * (big - 2) // (2 * big - 1))]


def test_empty_table(spark):
    assert collocations(frequent_phrases(documents(spark, []), Workspace.fresh(spark, "test"))).count() == 0
