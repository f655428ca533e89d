"""Secret scans against plain regular expressions. All credentials are made up."""

import random
import re
import time

from cinecast.llm.secret_scan import RULES, Rule, masked, secret_spans, span_list
from cinecast.session import Workspace
from tests.llm.support import documents

HEX = "0123456789abcdef" * 2
TEXTS = [
    None,
    "",
    "nothing here",
    f"é😀 password = 'hunter2hunter2' and {HEX}",
    "token=token:abcdefghijkl",
    "API_KEY: abc SECRET:abcdefgh",
    "AKIA" + "A" * 12 + " AKIA" + "B" * 11,
    f"secret={HEX}",
    f"secret={HEX}",
    "x" * 50_000 + " token=abcdefgh" * 300,
]


def expected(text):
    found = []
    for rank, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern.replace("(?i:", "(?ai:"), text or ""):
            if len(m.group(rule.group)) >= rule.at_least:
                found.append((m.start(), rank, rule.kind, m.end()))
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def spans(df):
    return {r[0]: r[1] for r in df.select("doc_id", span_list(df["secrets"])).collect()}


def test_spans_equal_plain_matches(spark):
    ledger = Workspace.fresh(spark, "test").path("ledger")
    found = spans(secret_spans(documents(spark, TEXTS), ledger))
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_ledger_reads_only_new_texts_and_rules(spark):
    ledger = Workspace.fresh(spark, "test").path("ledger")
    secret_spans(documents(spark, TEXTS[:4]), ledger)
    secret_spans(documents(spark, TEXTS[:6]), ledger)
    batches = spark.read.parquet(ledger).groupBy("batch").count().collect()
    assert sorted(r["count"] for r in batches) == [2, 3]  # NULL and '' are one text
    newer = (*RULES[:2], Rule("hex", r"[0-9a-f]{40,}", version=2))
    found = secret_spans(documents(spark, TEXTS[:6]), ledger, newer)
    latest = spark.read.parquet(ledger).filter("size(rules) = 1")
    assert latest.count() == 5 and {r["rules"][0] for r in latest.collect()} == {"hex@2"}
    assert "hex" not in spans(found)[3] and "assign" in spans(found)[3]


def test_masking_names_the_kind(spark):
    docs = documents(spark, ["a token=abcdefgh b", f"secret={HEX}!", "plain", None])
    found = secret_spans(docs, Workspace.fresh(spark, "test").path("ledger"))
    texts = {r[0]: r[1] for r in found.select("doc_id", masked(found["text"], found["secrets"])).collect()}
    assert texts == {0: "a [assign] b", 1: "[assign]!", 2: "plain", 3: None}


def test_whole_private_keys_and_long_logins_are_masked(spark):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIEmadeUp+/" * 5 + "abcd"] * 3 + ["c2hvcnQ="]
    body = "\n".join(lines)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    cases = {
        f"a {begin}\n{body}\n{end} b": "a [private_key] b",
        f"a {begin}\n{headers}{body}\n{end}\nb": "a [private_key]\nb",
        f"a {begin}\\n{body.replace(chr(10), chr(92) + 'n')}\\n{end}\\n b": "a [private_key]\\n b",
        f"-{begin}\n-" + "\n-".join(lines) + f"\n-{end}\nb": "-[private_key]\nb",
        f"a {begin}\n{body}\nThe next line.": "a [private_key]\nThe next line.",
        f"a {begin}\n{headers}{body}": "a [private_key]",
        f"{begin} is a first line.\n{begin}\n{body}\n{end}.": "[private_key] is a first line.\n[private_key].",
        f"a {begin}\n" + f"{lines[0]}\n" * 20_000 + f"{end} b": "a [private_key] b",
        f"a {begin}\n" + f"{lines[0]}\n" * 20_000 + "and b": "a [private_key]\nand b",
        f"https://{'u' * 300}:{'p' * 3000}@host/": "https[url_login]host/",
    }
    docs = documents(spark, list(cases))
    found = secret_spans(docs, Workspace.fresh(spark, "test").path("ledger"))
    texts = {r[0]: r[1] for r in found.select("doc_id", masked(found["text"], found["secrets"])).collect()}
    assert [texts[i] for i in range(len(cases))] == list(cases.values())
    assert spans(found) == {i: expected(t) for i, t in enumerate(cases)}


def test_empty_table(spark):
    docs = documents(spark, []).selectExpr("*", "1 AS secrets")
    assert secret_spans(docs, Workspace.fresh(spark, "test").path("ledger")).count() == 0


def test_a_text_full_of_findings_is_read_in_seconds(spark):
    rng = random.Random(13)
    # Made-up credentials; an access key inside a token gives overlapping findings.
    kinds = ["tökén AKIA{:016d}", "token={:012d} é", "password: AKIA{:014d}", "{:032d}", "secret=short"]
    parts = [rng.choice(kinds).format(rng.randrange(10**12)) for _ in range(100_000)]
    text = "\n".join(parts)
    docs = documents(spark, [text, "é " + "\n".join(parts[:250])])
    begin = time.monotonic()
    found = secret_spans(docs, Workspace.fresh(spark, "test").path("ledger"))
    rows = {r["doc_id"]: r for r in found.select("doc_id", "text", "secrets", masked(found["text"], found["secrets"]).alias("masked")).collect()}
    assert time.monotonic() - begin < 60
    for row in rows.values():
        expected, out, at = [], [], 0
        for order, rule in enumerate(RULES):
            for m in re.finditer(rule.pattern, row["text"]):
                if len(m[rule.group]) >= rule.at_least:
                    expected.append((m.start(), order, rule.kind, m.end()))
        expected = [(start, kind, end) for start, _, kind, end in sorted(expected)]
        assert [tuple(s) for s in row["secrets"]] == expected and len(expected) > 200
        for start, kind, end in expected:
            if start >= at:
                out += [row["text"][at:start], f"[{kind}]"]
            at = max(at, end)
        assert row["masked"] == "".join(out) + row["text"][at:]
