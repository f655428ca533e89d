"""The stages on a small table. Documents and credentials are made up for the test."""

import random

import corpus_pipeline
from cinecast.session import Workspace
from tests.llm.support import DOCUMENT, documents
from tests.llm.test_language_id import sentence

LANGS = ["xx", "yy"]


def table(spark):
    rng = random.Random(12)
    langs = [LANGS[i % 2] for i in range(160)]
    texts = [sentence(rng, lang, 60) for lang in langs]
    texts[150:153] = [texts[0], texts[0].upper(), texts[1] + " extra"]
    texts[153] += " token=abcdefgh12345678"
    texts += [None, "", "123 456"]
    docs = documents(spark, texts, langs + [None] * 3, [f"s{i % 3}" for i in range(163)])
    return docs, texts


def test_each_stage_takes_effect(spark):
    docs, texts = table(spark)
    kept, ids = docs, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = Workspace.fresh(spark, "test").save(stage(spark, kept, ""), "stage")
        assert kept.columns == docs.columns, name
        ids.append({r["doc_id"] for r in kept.select("doc_id").collect()})
        if name == "secret scans":
            masked = kept.filter("doc_id = 153").first()
    assert ids[0] == set(range(160))
    assert ids[1] == set(range(160)) - {150, 151, 152}
    assert ids[2] == ids[1]
    assert masked["text"] == texts[153].replace("token=abcdefgh12345678", "[assign]")
    assert masked["n_chars"] == len(masked["text"])
    assert ids[3] < ids[2] and len(ids[3]) > 70


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = documents(spark, ["some words", "other words", None, "", "123 456"])
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(0, "und"), (1, "und")]


def test_rows_with_missing_and_repeated_ids_are_packed_once_each(spark):
    rng = random.Random(5)
    texts = [sentence(rng, "xx", 60) for _ in range(4)] + [sentence(rng, "yy", 9000)]
    ids = [None, None, 7, 7, 8]
    rows = [(i, t, "xx", "s", len(t)) for i, t in zip(ids, texts, strict=True)]
    # A near copy without an id, exact copies that share one, and a copy with a larger id.
    rows += [(None, texts[2] + " extra", "xx", "s", 1), rows[4], rows[4], (9, texts[4], "xx", "s", 1)]
    docs = Workspace.fresh(spark, "test").save(spark.createDataFrame(rows, DOCUMENT), "docs")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        (i or 0, t) for i, t in zip(ids, texts, strict=True)
    )
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    per_row = [r for r in packed if r["piece"] == 0]
    assert sorted(r["doc_id"] or 0 for r in per_row) == sorted(r[0] or 0 for r in rows)
    assert len({r["piece"] for r in packed}) > 1
    taken = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    assert all(a[0] < b[0] or a[1] + a[2] <= b[1] for a, b in zip(taken, taken[1:]))


def test_an_empty_table_gives_no_sequences(spark):
    kept = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        kept = Workspace.fresh(spark, "test").save(stage(spark, kept, ""), "stage")
    assert kept.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(kept.columns)
