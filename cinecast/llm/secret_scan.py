"""Find leaked credentials in every version of a text, reading each distinct text once.

Texts are addressed by the SHA-256 of their content. A ledger table records, per distinct
text, which rule versions have read it and what they found. A scan reads only texts and
rule versions that the ledger does not hold yet, appends what it finds, and joins the
findings back to every row that carries the text. All of it is DataFrame expressions.

Defined cases: NULL text counts as empty; repeated rows each get their result; rows with a
NULL id stay; a column ``secrets`` is replaced. Overlapping findings of different kinds are all reported."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecast.llm.columns import let
from cinecast.operators.joins import broadcast_if_small
from cinecast.session import read_existing

SPAN = "array<struct<start:bigint,kind:string,end:bigint>>"
LEDGER_SCHEMA = f"blob string, rules array<string>, found {SPAN}"


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts when its ``group`` has ``at_least`` characters.

    Raise ``version`` with every change, so that texts are read again."""

    kind: str
    pattern: str
    at_least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key's body runs to its END line. Where that is missing, it runs over the key's headers
#: and base64: long runs of it, and lines that hold nothing else. No part of it can match back and
#: forth, and none crosses another BEGIN, so that long texts are read once.
_KEY_TO_END = r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
_LINE_BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+"
_KEY_HEADERS = rf"(?:{_LINE_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
_KEY_LINES = (
    r"""(?:(?:\\[rn]|[\x20\t\r\n>#*|"',-])*+[A-Za-z0-9+/=]{16,}+"""
    rf"""|{_LINE_BREAK}[A-Za-z0-9+/]++=*+(?=[\x20\t]*+(?![^\x20\t\r\n\\"'])))*+"""
)

RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        at_least=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", at_least=16),
    # Same matches as [0-9a-f]+ with the short ones dropped, without listing every short run.
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule(
        "private_key",
        rf"-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY-----(?:{_KEY_TO_END}|{_KEY_HEADERS}{_KEY_LINES})",
        version=2,
    ),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/:@]++@", version=2),
)


#: Matches that are worked through one by one. Longer lists are cut into parts of this size, as a list
#: is copied whenever it grows.
PART = 100


def _parts(items: Column) -> Column:
    """The array cut into arrays of ``PART`` items; none for an empty array."""
    starts = F.filter(F.sequence(F.lit(1), F.size(items) + 1, F.lit(PART)), lambda i: i <= F.size(items))
    return F.transform(starts, lambda i: F.slice(items, i, PART))


def _before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value, all earlier ones merged, starting from zero."""
    zero = F.array(F.lit(0).cast("long"))
    return F.aggregate(values, zero, lambda found, x: F.array_append(found, merge(F.element_at(found, -1), x)))


def _spans(text: Column, rule: Rule) -> Column:
    """The rule's matches as spans in code points.

    The text between matches and the matches themselves alternate, so a running sum of
    their lengths gives each match's place: first within a part, then over all parts."""
    pattern = F.lit(rule.pattern)
    step = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        counts = F.length(piece["value"]) >= rule.at_least
        return F.struct(
            end.alias("at"),
            F.when(counts, F.array_append(state["spans"], span(start, end)))
            .otherwise(state["spans"])
            .cast(SPAN)
            .alias("spans"),
        )

    def joined(parts: Column) -> Column:
        def moved(starts: Column) -> Column:
            return F.transform(
                parts,
                lambda part, i: F.transform(
                    part["spans"], lambda s: span(s["start"] + starts[i], s["end"] + starts[i])
                ),
            )

        return F.flatten(let(_before(F.transform(parts, lambda part: part["at"]), lambda a, b: a + b), moved)).cast(SPAN)

    pieces = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    found = let(
        let(pieces, lambda all_pieces: F.transform(_parts(all_pieces), lambda part: F.aggregate(part, step, add))), joined
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPAN))


def scan_new_texts(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Read the distinct ``text`` values that some rule has not read, and append to the ledger."""
    spark = texts.sparkSession
    blobs = (
        texts.select(F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("blob", F.sha2("text", 256))
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
    )
    wanted = F.array(*(F.lit(r.key) for r in rules))
    seen = read_existing(spark, ledger, LEDGER_SCHEMA)
    if seen is None:
        due = blobs.withColumn("due", wanted)
    else:
        known = seen.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
        unread = F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
        due = blobs.join(known, "blob", "left").withColumn("due", unread).filter(F.size("due") > 0)
    found = F.concat(
        *(
            F.when(F.array_contains("due", r.key), _spans(F.col("text"), r)).otherwise(
                F.array().cast(SPAN)
            )
            for r in rules
        )
    )
    batch = f"{ledger.rstrip('/')}/batch={uuid.uuid4().hex}"
    due.select("blob", F.col("due").alias("rules"), found.alias("found")).write.parquet(batch)


def secret_spans(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``, the spans found in ``text`` by start and rule order, to every row.

    ``ledger`` is a table folder kept between runs; a missing one is started."""
    scan_new_texts(docs, ledger, rules)
    current = F.array_intersect("rules", F.array(*(F.lit(r.key) for r in rules)))
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    # What an older version of a rule found does not count.
    valid = F.filter(
        "found",
        lambda span: F.exists(current, lambda key: F.substring_index(key, "@", 1) == span["kind"]),
    )
    ranked = F.transform(
        valid,
        lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"], s["end"]),
    )
    found = (
        docs.sparkSession.read.schema(LEDGER_SCHEMA)
        .parquet(ledger)
        .filter(F.size("found") > 0)
        .groupBy(F.col("blob").alias("_blob"))
        .agg(F.sort_array(F.flatten(F.collect_set(ranked))).alias("_ranked"))
        .select(
            "_blob",
            F.transform(
                "_ranked",
                lambda s: F.struct(
                    s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")
                ),
            ).alias("secrets"),
        )
    )
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (
        docs.drop("secrets")
        .withColumn("_blob", blob)
        .join(broadcast_if_small(found), "_blob", "left")
        .withColumn("secrets", F.coalesce("secrets", F.array().cast(SPAN)))
        .drop("_blob")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _masked_part(text: Column, begin: Column, covered: Column, spans: Column) -> Column:
    """A stretch of text from ``begin`` on with its spans replaced, without what is ``covered`` already."""

    def between(a: Column, b: Column) -> Column:
        return F.substring(text, (a - begin).cast("int") + 1, F.greatest(b - a, F.lit(0)).cast("int"))

    def add(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        label = F.concat(F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], between(state["at"], span["start"]), label)).alias("out"),
        )

    start = F.struct(F.greatest(begin, covered).alias("at"), F.lit("").alias("out"))
    return let(
        F.aggregate(spans, start, add), lambda s: F.concat(s["out"], between(s["at"], begin + F.length(text)))
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[kind]``; of overlapping spans the first is named.

    Each part of the spans is applied to its own stretch of the text, which ends where the next begins."""

    def by_part(parts: Column) -> Column:
        begins = F.transform(parts, lambda part, i: F.when(i == 0, F.lit(0).cast("long")).otherwise(part[0]["start"]))
        ends = F.concat(F.slice(begins, 2, F.size(parts)), F.array(F.length(text).cast("long")))
        covered = _before(F.transform(parts, lambda part: F.array_max(F.transform(part, lambda s: s["end"]))), F.greatest)

        def one(bounds: Column) -> Column:
            stretch = F.substring(text, bounds["begin"].cast("int") + 1, (bounds["end"] - bounds["begin"]).cast("int"))
            return let(stretch, lambda t: _masked_part(t, bounds["begin"], bounds["covered"], bounds["spans"]))

        # ``covered`` has one value more, for after the last part.
        bounds = F.arrays_zip(
            begins.alias("begin"), ends.alias("end"), F.slice(covered, 1, F.size(parts)).alias("covered"), parts.alias("spans")
        )
        return F.array_join(F.transform(bounds, one), "")

    return F.when(F.size(spans) > 0, let(_parts(spans), by_part)).otherwise(text)
