import textwrap

from cinecast.llm.licenses import FULL_TEXTS, HEADERS, findings, license_findings, long_notices
from tests.llm.support import documents, words


def test_notices_are_found_in_place_and_named(spark):
    import random

    filler = words(random.Random(11), 3000)
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Published under the Apache License, Version 2.0.": "Apache-2.0",
        "Not licensed under the MIT License.": None,
        "Copyright by somebody else.": None,
    }
    texts = [f"{filler}\né😀. {notice}\nThe end." for notice in notices] + [None, "", filler]
    rows = {r["doc_id"]: r for r in license_findings(documents(spark, texts)).collect()}
    assert sorted(rows) == list(range(len(notices)))
    for i, (notice, license) in enumerate(notices.items()):
        assert texts[i][rows[i]["start"] : rows[i]["end"]].strip() == notice
        assert rows[i]["license"] == license
    assert rows[5]["missing"] == ["licensed"] and rows[0]["missing"] == rows[0]["extra"] == []


def test_several_notices_in_one_text(spark):
    text = "Released under the MIT License.\n" + "Other line.\n" * 5 + "Licensed under CC BY 4.0."
    found = license_findings(documents(spark, [text, text])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(d, k) for d in (0, 1) for k in ("CC-BY-4.0", "MIT")]


def licenses(text):
    return [f.license for f in findings(text)]


def wrapped(words, prefix=""):
    return textwrap.fill(" ".join(words), 70, initial_indent=prefix, subsequent_indent=prefix, break_on_hyphens=False)


def test_standard_headers_full_texts_and_identifiers():
    known, _ = long_notices()
    assert [n.license for n in known] == [*HEADERS, *FULL_TEXTS]
    for notice in known:
        text = "Copyright (c) 2020 Somebody\n\n" + wrapped(notice.words, " * ") + "\n\nimport os"
        assert licenses(text) == [notice.license]
    assert licenses("# SPDX-License-Identifier: MIT") == ["MIT"]
    assert licenses("SPDX-License-Identifier: GPL-2.0-or-later OR Apache-2.0\n") == ["Apache-2.0", "GPL-2.0"]


def test_only_added_negations_of_the_grant_count():
    assert licenses("This file is not\nlicensed under the MIT License.") == [None]
    assert licenses("Although not required, it is licensed under the MIT License.") == ["MIT"]
    apache = HEADERS["Apache-2.0"]
    assert licenses(apache) == ["Apache-2.0"] and "Apache-2.0" not in licenses("This is not " + apache)


def test_every_notice_of_a_passage_is_found():
    assert licenses("Released under the MIT License. Licensed under CC BY 4.0.") == ["MIT", "CC-BY-4.0"]
    assert licenses("Licensed under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert licenses("Licensed under the MIT License. Licensed under the Odd License.") == ["MIT", None]
    listed = ["Released under the MIT License.", "Licensed under CC BY 4.0."] * 500
    assert licenses("\n".join(listed)) == ["MIT", "CC-BY-4.0"] * 500
