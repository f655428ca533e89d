import hashlib
import random
import re

from pyspark.sql import functions as F

from cinecast.llm.line_dedup import kept_lines, with_line_bitmaps
from cinecast.llm.queries import deduplicated_lines
from cinecast.session import Workspace
from tests.llm.support import DOCUMENT, documents, words

ENDS = " \t\n\x0b\x0c\r"


def key_of(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(ENDS))


def brute(rows, shortest=10):
    """Expected lines in all, dropped lines and kept text of each row."""
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < shortest or min(holders[key_of(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up_texts():
    """Texts with common, short, accented, repeated and oddly spaced lines."""
    rng = random.Random(4)
    common = [words(rng, 4) for _ in range(30)] + ["short", "ééééééééé", "éééééééééé", "exactly 10", "", " nine chars"]
    spaced = [lambda s: s, str.upper, lambda s: f" \t{s}\r", lambda s: s + "\x0b "]
    texts = []
    for _ in range(400):
        lines = [rng.choice(spaced)(rng.choice(common)) for _ in range(rng.randrange(12))]
        lines += ["The line that everyone has"] * rng.randrange(3) + [words(rng, 5) for _ in range(rng.randrange(4))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return texts + [None, "", "\n\n", "\n".join(f"own line number {i}" for i in range(30_000))]


def test_kept_lines_equal_brute_force(spark):
    texts = made_up_texts()
    docs = documents(spark, texts).repartition(5)
    found = with_line_bitmaps(docs, Workspace.fresh(spark, "test"))
    rows = found.select("doc_id", "n_lines", "n_dropped", kept_lines(F.col("text"), F.col("keep")).alias("kept"))
    assert sorted(map(tuple, rows.collect())) == brute(list(enumerate(texts)))


def test_a_key_over_many_tasks_keeps_its_first_document(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # small tasks stay apart, so that one key fills several
    try:
        texts = ["all of these are equal\nall of these are equal"] * 900
        found = with_line_bitmaps(documents(spark, texts), Workspace.fresh(spark, "test"))
        assert {r["doc_id"]: r["n_dropped"] for r in found.collect()} == {i: 2 * (i > 0) for i in range(900)}
    finally:
        spark.conf.set(name, before)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a shared line\nown"), (1, "a shared line\nown"), (1, "x\na shared line"), (None, "a shared line"), (2, "A SHARED LINE")]
    docs = spark.createDataFrame([(i, t, None, None, 7) for i, t in rows], DOCUMENT)
    docs = docs.withColumns({"keep": F.lit("x"), "mark": F.lit(1), "doc": F.lit("d"), "position": F.lit(0)})
    found = with_line_bitmaps(docs, Workspace.fresh(spark, "test"))
    assert sorted((r["doc_id"] or 99, r["n_dropped"], r["doc"]) for r in found.collect()) == [
        (1, 0, "d"), (1, 0, "d"), (1, 0, "d"), (2, 1, "d"), (99, 1, "d"),
    ]
    assert with_line_bitmaps(documents(spark, []), Workspace.fresh(spark, "test")).count() == 0


def test_query_hashes_the_kept_text(spark, tmp_path):
    texts = ["one line here\nand another one", "One line here\nkept", None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, deduplicated_lines(spark, str(tmp_path)).collect()))
    kept = [texts[0], "kept", ""]
    assert found == [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in enumerate(zip([2, 2, 1], [0, 1, 0], kept))]
