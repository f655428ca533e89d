import random
from itertools import permutations

import pytest

from cinecast.llm.filter_audit import document_stream, failure_counts, order_report
from cinecast.session import Workspace
from tests.llm.support import documents, words

LABELS = "doc_id bigint, quality int, toxic int"


def fails(text, copy):
    found = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    rules = {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * capitals > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": copy,
    }
    return {name for name, failed in rules.items() if failed}


def brute(rows, labels):
    """The whole report by applying each order to every document."""
    smallest = {}
    for doc, text, _ in rows:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    failed = {}
    for doc, text, source in rows:
        failed.setdefault(source or "", []).append((doc, fails(text or "", doc > smallest[text or ""])))
    report, shapley = {}, {}
    for part, docs in failed.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [doc for doc, f in left if name in f]
                left = [(doc, f) for doc, f in left if name not in f]
                everywhere = sum(name in f for _, f in docs)
                alone = sum(f == {name} for _, f in docs)
                lost = [sum(labels.get(doc, (0, 0))[i] == 1 for doc in gone) for i in (0, 1)]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                report[part, "".join(order), step] = (len(left), len(gone), everywhere - len(gone), alone, *lost)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in report.items()}


def audited(spark, path, labels):
    counts = failure_counts(document_stream(spark, path), 5000, labels, Workspace.fresh(spark, "test"))
    return {tuple(r)[:3]: tuple(r)[3:] for r in order_report(counts).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_report_equals_brute_force(spark, tmp_path, seed):
    rng = random.Random(seed)
    pool = [None, "", "Short", words(rng, 250, 10**6), words(rng, 300, 60), "# " + words(rng, 210, 10**6)]
    pool += [words(rng, 250, 10**6).upper(), words(rng, 30) + "\t|", "é" * 300]
    rows = [(i, rng.choice(pool), rng.choice(["web", "books", None])) for i in range(300)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 3)}
    # Several files in an order of their own, so that smaller ids arrive in later micro-batches.
    rng.shuffle(rows)
    for i in range(0, 300, 30):
        part = spark.createDataFrame(rows[i : i + 30], "doc_id bigint, text string, source string")
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents")
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)
    assert audited(spark, f"{tmp_path}/documents", table) == brute(rows, labels)


def test_rows_that_share_an_id_are_no_copies(spark, tmp_path):
    rows = [(3, "same", "a"), (3, "same", "a"), (None, "same", "b"), (1, "other", "a"), (None, "third", "b"), (None, "third", "b")]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 0), (None, 1, 1)], LABELS)
    found = audited(spark, f"{tmp_path}/documents", labels)
    assert found["a", "EABCD", 1] == (3, 0, 0, 0, 0, 0, 0)
    assert found["b", "EABCD", 1][:2] == (2, 1)
    assert found["a", "ABCDE", 1] == (0, 3, 0, 3, 2, 0, 360)


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents")
    assert audited(spark, f"{tmp_path}/documents", spark.createDataFrame([], LABELS)) == {}
