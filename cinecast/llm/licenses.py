"""Find license notices in documents by conditional compression.

A notice compresses far better when the compressor already knows its wording. Each sentence or
run of sentences about licensing is compressed with every known notice as a raw dictionary, and
the notice that saves most wins. A winner counts only if a word-by-word comparison confirms it:
the words that name the license must all be there, few others may differ, and none may be added
that negate the grant. The differences are returned, so that changed terms can be reviewed. The
rest of the passage is then searched for further notices.

Standard headers and full license texts are long, so they are first located by the runs of words
they share with a text. SPDX identifiers are read as such.

Defined cases: NULL and empty texts have no findings; a text may have several; licensing
sentences that match no known notice are returned with a NULL ``license``."""

from __future__ import annotations

import pkgutil
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: License identifiers and the names that notices give them.
NAMES = {
    "MIT": "MIT License",
    "Apache-2.0": "Apache License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "MPL-2.0": "Mozilla Public License, version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}
#: Longer names of the same licenses.
LONG_NAMES = {
    f"CC-{terms}-4.0": f"Creative Commons {name} 4.0 International License"
    for terms, name in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-NC": "Attribution-NonCommercial",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
FRAMES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
)
#: How a sentence goes on to name another license.
FURTHER = ("or the {}.", "and the {}.", "or {}.", "and {}.")
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of
the {0} as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the {0} for more details. You should have received a copy of the {0} along with this program. If
not, see <https://www.gnu.org/licenses/>."""
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": GNU_HEADER.format("GNU General Public License", 2),
    "GPL-3.0": GNU_HEADER.format("GNU General Public License", 3),
    "LGPL-3.0": GNU_HEADER.format("GNU Lesser General Public License", 3),
    "AGPL-3.0": GNU_HEADER.format("GNU Affero General Public License", 3),
}
#: Licenses whose full text is in the folder ``license_texts``.
FULL_TEXTS = (
    "MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0",
    "GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC0-1.0", "CC-BY-SA-4.0",
)
CUE = r"(?i)licen[cs]e|copyright|creative commons|warrant(?:y|ies)|SPDX|all rights reserved"
#: Sentences about licensing belong to one notice when at most this many others lie between.
GAP = 2
#: Part of a notice's words that may differ, besides the name.
MAX_CHANGED = 0.25
#: Long notices are located by runs of so many words.
SEED = 8
#: Added words that turn a grant around, and those that make it another license's.
NEGATIONS = frozenset(("not", "no", "never", "neither", "cannot", "isn", "aren"))
QUALIFIERS = frozenset(("affero", "lesser", "library", "noncommercial", "noderivatives", "sharealike"))

_CUE = re.compile(CUE)
_GRANT = re.compile(r"(?i)\b(?:licen[cs]ed|released|published|available|distributed)\s+under\b")
_SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s+[A-Z]|\s*$)|$)", re.MULTILINE)
_SENTENCE_END = re.compile(r"[.!?]\s+|\n")
#: A line that starts with a capital starts a clause; others go on with the line before.
_CLAUSE_END = re.compile(r"[.!?,;:()]|\n\s*\n|\n(?=[^A-Za-z0-9]*[A-Z])")
_WORD = re.compile(r"[A-Za-z0-9][A-Za-z0-9.\-]*[A-Za-z0-9]|[A-Za-z0-9]")
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_SPDX_ID})*)")
FINDING = "start bigint, `end` bigint, license string, nearest string, saved double, missing array<string>, extra array<string>"


class Found(NamedTuple):
    """A passage, its license if confirmed, the nearest notice's license, and the differences."""

    start: int
    end: int
    license: str | None
    nearest: str | None
    saved: float
    missing: list[str]
    extra: list[str]


def words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def packed_size(text: str) -> int:
    return len(zstandard.ZstdCompressor(level=19).compress(text.encode("utf-8", "replace")))


class Notice:
    """A known wording; none of its first ``title`` words that name the license may be missing."""

    def __init__(self, license: str, name: str, text: str, title: int | None = None):
        self.license, self.words = license, words(text)
        self.name, self.counts = set(words(name)) & set(self.words[:title]), Counter(self.words)
        self.title = title
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=known)

    def size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode("utf-8", "replace")))

    def compare(self, block: list[str], shortest: int = 1) -> tuple[int, int, list[int], list[str]]:
        """First and last place in the block, places of the notice's words that it lacks, and words it has instead.

        The first and last common run have at least ``shortest`` words."""
        steps = SequenceMatcher(None, self.words, block, autojunk=False).get_opcodes()
        same = [i for i, (kind, a, b, _, _) in enumerate(steps) if kind == "equal" and b - a >= shortest]
        if not same:
            return 0, 0, list(range(len(self.words))), []
        inside = steps[same[0] : same[-1] + 1]
        common = {i for kind, a, b, _, _ in inside if kind == "equal" for i in range(a, b)}
        missing = [i for i in range(len(self.words)) if i not in common]
        extra = [w for kind, _, _, a, b in inside if kind != "equal" for w in block[a:b]]
        return inside[0][3], inside[-1][4], missing, extra

    def confirmed(self, before: str, missing: list[int], extra: list[str]) -> bool:
        """Whether the differences leave the grant as it is.

        ``before`` is the text up to the notice's first letter; a negation counts in the same clause."""
        clause = _CLAUSE_END.split(before[-300:])[-1]
        added = {*extra, *words(clause)}
        changed = len(missing) + len(extra)
        return (
            changed <= MAX_CHANGED * len(self.words)
            and not self.name & {self.words[i] for i in missing if self.title is None or i < self.title}
            and not NEGATIONS & added
            and not QUALIFIERS & set(extra)
        )


@lru_cache(2)
def notices(further: bool = False) -> list[Notice]:
    names = [*NAMES.items(), *LONG_NAMES.items()]
    return [Notice(key, name, frame.format(name)) for key, name in names for frame in (FURTHER if further else FRAMES)]


@lru_cache(1)
def long_notices() -> tuple[list[Notice], dict[tuple[str, ...], list[tuple[int, int]]]]:
    """Standard headers and full texts, and where each run of ``SEED`` words occurs in them."""
    full = {key: pkgutil.get_data(__package__, f"license_texts/{key}.txt").decode() for key in FULL_TEXTS}
    names = NAMES | LONG_NAMES
    known = [Notice(key, NAMES[key], text) for key, text in HEADERS.items()]
    known += [Notice(key, names[key], text, title=12) for key, text in full.items()]
    seeds = defaultdict(list)
    for n, notice in enumerate(known):
        for i in range(len(notice.words) - SEED + 1):
            seeds[tuple(notice.words[i : i + SEED])].append((n, i))
    return known, dict(seeds)


def _up_to(text: str, start: int) -> str:
    """The text shortly before a notice, with its first letter."""
    return text[max(0, start - 300) : start + 1]


def find_long(text: str) -> Iterator[Found]:
    """Standard headers and full license texts, in order."""
    known, seeds = long_notices()
    places = list(_WORD.finditer(text))
    found = [place.group().lower() for place in places]
    at = done = 0
    tried = set()
    while at + SEED <= len(found):
        best = None
        for n, i in seeds.get(tuple(found[at : at + SEED]), ()):
            notice = known[n]
            slack = int(MAX_CHANGED * len(notice.words)) + 1
            if (n, (at - i) // slack) in tried:
                continue
            tried.add((n, (at - i) // slack))
            first = max(done, at - i - slack)
            window = found[first : at - i + len(notice.words) + slack]
            if (notice.counts - Counter(window)).total() > slack:
                continue
            a, b, missing, extra = notice.compare(window, 3)
            if b and notice.confirmed(_up_to(text, places[first + a].start()), missing, extra):
                score = len(notice.words) - 2 * len(missing) - len(extra)
                if best is None or score > best[0]:
                    best = score, notice, first + a, first + b, missing, extra
        if best is None:
            at += 1
            continue
        _, notice, a, done, missing, extra = best
        start, end = places[a].start(), places[done - 1].end()
        saved = 1 - notice.size(text[start:end]) / packed_size(text[start:end])
        yield Found(start, end, notice.license, notice.license, saved, [notice.words[i] for i in missing], extra)
        at = done


def find_identifiers(text: str) -> Iterator[Found]:
    """The licenses that SPDX identifiers name, one by one."""
    known = {key.lower(): key for key in NAMES}
    for tag in _SPDX.finditer(text):
        for part in re.finditer(r"(?<!WITH )(?<![^\s(])[A-Za-z0-9][A-Za-z0-9.+:-]*", tag.group(1)):
            if part.group() in ("OR", "AND", "WITH"):
                continue
            name = re.sub(r"(?:\+|-only|-or-later)?\.?$", "", part.group(), count=1).lower()
            key = known.get(name)
            yield Found(tag.start(), tag.end(), key, key, 1.0 if key else 0.0, [], [] if key else [name])


@lru_cache(20_000)
def identify(block: str, further: bool = False, before: str = "") -> Found:
    """The notice in a passage: of those that save most, the one with the fewest differences.

    ``before`` is the start of its first sentence, if that began on an earlier line."""
    known, alone = notices(further), packed_size(block)
    sizes = [n.size(block) for n in known]
    ranked = sorted(range(len(sizes)), key=sizes.__getitem__)
    places = list(_WORD.finditer(block))
    found = [place.group().lower() for place in places]
    best = None
    for rank, i in enumerate(ranked):
        if rank >= len(FRAMES) and best[0][0]:
            break
        notice = known[i]
        a, b, missing, extra = notice.compare(found)
        changed = len(missing) + len(extra)
        confirmed = b > 0 and notice.confirmed(before + block[: places[a].start() + 1], missing, extra)
        if best is None or (confirmed, -changed) > best[0] and (confirmed or rank < len(FRAMES)):
            start, end = (places[a].start(), places[b - 1].end()) if confirmed else (0, len(block))
            license = notice.license if confirmed else None
            best = (confirmed, -changed), Found(start, end, license, notice.license, 1 - sizes[i] / alone, [notice.words[i] for i in missing], extra)
    return best[1]


def find_short(text: str, start: int, end: int, further: bool = False) -> list[Found]:
    """Every notice in a passage, or the passage as a whole if none is confirmed."""
    first = _WORD.search(text, start, end)
    goes_on = first is not None and first.group()[0].islower() and not further
    before = _CLAUSE_END.split(_up_to(text, start)[:-1])[-1] if goes_on else ""
    found = identify(text[start:end], further, before)
    if found.license is None:
        parts = [(start + s.start(), start + s.end()) for s in _SENTENCE.finditer(text[start:end])]
        if len(parts) > 1 and not further:
            single = [f for a, b in parts if _CUE.search(text, a, b) for f in find_short(text, a, b)]
            if any(f.license for f in single):
                return [f for f in single if f.license or _GRANT.search(text, f.start, f.end)]
        return [found._replace(start=start, end=end)]
    a, b = start + found.start, start + found.end
    own = max([start, *(stop.end() for stop in _SENTENCE_END.finditer(text, start, a))])
    rows = [found._replace(start=own, end=b)]
    stop = _SENTENCE_END.search(text, b, end)
    same = stop.start() if stop else end
    if _WORD.search(text, b, same):
        rows += [f for f in find_short(text, b, same, further=True) if f.license]
    for a, b in ((start, own), (same, end)):
        if _CUE.search(text, a, b):
            rows += [f for f in find_short(text, a, b) if f.license or _GRANT.search(text, f.start, f.end)]
    return sorted(rows)


def blocks(text: str) -> Iterator[tuple[int, int]]:
    """Places of runs of sentences about licensing."""
    if not _CUE.search(text):
        return
    start = end = None
    since = 0
    for sentence in _SENTENCE.finditer(text):
        since += 1
        if _CUE.search(sentence.group()):
            if start is not None and since > GAP + 1:
                yield start, end
                start = None
            start = sentence.start() if start is None else start
            end, since = sentence.end(), 0
    if start is not None:
        yield start, end


def findings(text: str) -> list[Found]:
    """All notices of a text by place, and its licensing passages that hold no known one."""
    passages = list(blocks(text))
    if not passages:
        return []
    rows = sorted([*find_long(text), *find_identifiers(text)], key=lambda f: f[:2])
    taken = [(f.start, f.end) for f in rows]
    for start, end in passages:
        at = start
        for a, b in [*((a, b) for a, b in taken if b > start and a < end), (end, end)]:
            for first, last in _pieces(text, at, a):
                if _CUE.search(text, first, last):
                    rows += _between(text, first, last, taken)
            at = max(at, b)
    return sorted(rows, key=lambda f: (f.start, f.end, f.license or ""))


def _pieces(text: str, start: int, end: int, size: int = 1000) -> Iterator[tuple[int, int]]:
    """A passage in pieces of about ``size`` characters that end with a sentence, as lists of notices get long."""
    while end - start > size:
        stop = re.compile(r"[.!?]\s").search(text, start + size, min(end, start + 2 * size))
        stop = stop or re.compile(r"\n").search(text, start + size, end)
        if not stop:
            break
        yield start, stop.end()
        start = stop.end()
    if start < end:
        yield start, end


def _between(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> list[Found]:
    """Notices of a passage beside the long ones; titles and copyright lines next to those are theirs."""
    found = find_short(text, start, end)
    near = any(
        sum(1 for _ in _SENTENCE.finditer(text, min(end, b), max(start, a))) <= GAP + 1
        for a, b in taken
        if a - end < 1000 and start - b < 1000
    )
    if len(found) == 1 and found[0].license:
        # The only notice of a passage has all of it.
        return [found[0]._replace(start=start, end=end)]
    return [f for f in found if f.license or not near or _GRANT.search(text, f.start, f.end)]


def license_findings(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per licensing passage: ``key``, its place in code points, the license and why."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (name, *found)
                for name, text in zip(batch[key], batch["text"], strict=True)
                for found in findings(text)
            ]
            columns = [key, "start", "end", "license", "nearest", "saved", "missing", "extra"]
            yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema[key].dataType.simpleString()
    hinted = docs.select(key, "text").filter(F.col("text").rlike(CUE))
    return hinted.mapInPandas(scan, f"`{key}` {kind}, {FINDING}")
