import random

from cinecast.llm import language_id
from tests.llm.support import documents

SYLLABLES = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sch", "ung", "ber", "eit"], "zz": ["ción", "ñas", "dor", "llo"]}


def sentence(rng, lang, n=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [sentence(rng, lang) for lang in langs]
    model = language_id.fit(documents(spark, texts[:200], langs[:200]), per_language=100, landmarks=20)
    odd = [None, "", "123 ... 😀", sentence(rng, "yy", 20_000), "KA LO MI"]
    found = language_id.with_language(documents(spark, texts[200:] + odd), model)
    rows = {r["doc_id"]: (r["lang_pred"], r["lang_score"]) for r in found.collect()}
    assert sum(rows[i][0] == langs[200 + i] for i in range(100)) >= 97
    assert [rows[i] for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert rows[103][0] == "yy" and rows[104][0] == "xx"
    assert all(0 <= score <= 1 for _, score in rows.values())


def test_without_labels_everything_is_undetermined(spark):
    model = language_id.fit(documents(spark, ["abc", None]))
    assert [r["lang_pred"] for r in language_id.with_language(documents(spark, ["abc"]), model).collect()] == ["und"]
