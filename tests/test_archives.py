"""Zip archive jobs on small archives built here (all contents are made up for the test)."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pandas as pd
import pytest

from cinecast.plans import ingest
from cinecast.session import Workspace

RATINGS = "1::10::4::900000000\r\n2::10::4.5::900000001\rbad line\n\n 3 :: 11 :: 3.0 :: 900000002\n4::12::x::1"
MOVIES = "10::Alpha (1995)::Drama\n11::Beta::Comedy::Extra\n\nabc::Gamma (2001)"


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archive_dir():
    good = _zip({"dump-a/ratings.dat": RATINGS, "dump-a/movies.dat": MOVIES, "dump-a/README.txt": "made up"})
    rows = [
        (1, "dump-a.zip", dt.datetime(2016, 1, 1), good),
        (2, "dump-b.zip", dt.datetime(2016, 1, 2), good[: len(good) // 3]),
        (3, "dump-a.zip", dt.datetime(2016, 2, 1), good),
        (4, "dump-c.zip", dt.datetime(2016, 3, 1), _zip({"dump-c/ratings.dat": "5::13::2.0::900000003\n"})),
        (5, "dump-d.zip", dt.datetime(2016, 4, 1), _zip({"dump-d/movies.dat": "13::Delta (1999)::War\n"})),
    ]
    folder = tempfile.mkdtemp(prefix="cinecast-archives-")
    pdf = pd.DataFrame(rows, columns=["archive_id", "file_name", "fetched_at", "payload"])
    pdf["fetched_at"] = pdf["fetched_at"].astype("datetime64[us]")
    pdf.to_parquet(os.path.join(folder, "archives.parquet"))
    return folder


def test_archive_report(spark, archive_dir):
    got = {r["archive_id"]: (r["status"], r["n_members"]) for r in ingest.archive_report(spark, archive_dir).collect()}
    assert got == {
        1: ("ok", 3),
        2: ("unreadable", None),
        3: ("refetch", 3),
        4: ("missing_movies", 1),
        5: ("missing_ratings", 1),
    }


def test_scan_zip_member_round_trip(spark, archive_dir):
    rows = ingest.scan_zip_member(spark, archive_dir).filter("archive_id = 1").collect()
    lines = {(r["member"], r["line_no"]): r["line"] for r in rows}
    assert [lines[("dump-a/ratings.dat", i)] for i in range(1, 7)] == [
        "1::10::4::900000000",
        "2::10::4.5::900000001",
        "bad line",
        "",
        " 3 :: 11 :: 3.0 :: 900000002",
        "4::12::x::1",
    ]
    assert ("dump-a/ratings.dat", 7) not in lines
    assert lines[("dump-a/README.txt", 1)] == "made up"
    assert not ingest.scan_zip_member(spark, archive_dir).filter("archive_id = 2").collect()


def test_archive_line_counts(spark, archive_dir):
    got = {(r["archive_id"], r["member"]): (r["n_lines"], r["n_good"], r["n_bad"])
           for r in ingest.archive_line_counts(spark, archive_dir).collect()}
    assert got[(1, "dump-a/ratings.dat")] == (6, 3, 3)
    assert got[(1, "dump-a/movies.dat")] == (4, 2, 2)
    assert (1, "dump-a/README.txt") not in got


def test_ingest_skips_unusable_and_is_idempotent(spark, archive_dir):
    from cinecast.sources.tables import read_archives

    out = tempfile.mkdtemp(prefix="cinecast-ingest-")
    first = ingest.ingest_archives(spark, read_archives(spark, archive_dir), out)
    rows = sorted((r["archive_id"], r["line_no"], r["user_id"], r["rating"]) for r in first.ratings.collect())
    assert rows == [(1, 1, 1, 4.0), (1, 2, 2, 4.5), (1, 5, 3, 3.0), (4, 1, 5, 2.0)]
    reasons = sorted((r["line_no"], r["reason"]) for r in first.quarantine.collect())
    assert reasons == [(3, "field_count"), (4, "blank"), (6, "bad_number")]
    movies = sorted((r["archive_id"], r["line_no"], r["movie_id"], r["genres"]) for r in first.movies.collect())
    assert movies == [(1, 1, 10, "Drama"), (1, 2, 11, "Comedy::Extra"), (1, 3, None, ""), (1, 4, None, ""),
                      (5, 1, 13, "War")]
    again = ingest.ingest_archives(spark, read_archives(spark, archive_dir), out)
    assert again.ratings.count() == len(rows)
    assert again.movies.count() == len(movies)


def test_a_first_fetch_that_arrives_late_is_not_counted_twice(spark, tmp_path):
    rows = {i: (i, "dump-a.zip", dt.datetime(2016, i, 1), _zip({"dump-a/ratings.dat": RATINGS, "dump-a/movies.dat": MOVIES})) for i in (1, 2)}
    schema = "archive_id bigint, file_name string, fetched_at timestamp, payload binary"
    results = {}
    for order in ([1, 2], [2, 1]):
        out = f"{tmp_path}/{order[0]}"
        for i in order:
            held = ingest.ingest_archives(spark, spark.createDataFrame([rows[i]], schema), out)
        results[order[0]] = [sorted(map(tuple, t.collect())) for t in (held.ratings, held.quarantine, held.movies)]
    assert results[1] == results[2] and results[1][0]


def test_sources_are_unified_and_invalid_ratings_kept_apart(spark, tmp_path, monkeypatch):
    log = [(1, 10, 3.0, 900000005), (2, 10, 4.5, 900000001), (7, 70, 3.3, 1), (8, None, 4.0, 1)]
    events = [(*row, dt.datetime(2016, 1, 1)) for row in log]
    lines = ["1::10::5::900000004", "3::11::2::900000002", "9::9::7::900000000", "bad"]
    archive = _zip({"dump-a/ratings.dat": RATINGS + "\n6::60::0.0::900000000", "dump-a/movies.dat": MOVIES})
    tables = {
        "rating_events": (events, "user_id bigint, movie_id bigint, rating double, epoch_s bigint, received_at timestamp"),
        "dump_lines": ([("a/ratings.dat", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no bigint, line string"),
        "archives": ([(1, "dump-a.zip", dt.datetime(2016, 1, 1), archive)], "archive_id bigint, file_name string, fetched_at timestamp, payload binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    folders, fresh = [], Workspace.fresh
    monkeypatch.setattr(Workspace, "fresh", lambda *a, **k: folders.append(fresh(*a, **k)) or folders[-1])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in ingest.unify_rating_sources(spark, str(tmp_path)).collect()}
    assert found[1, 10] == (3.0, 900000005, "log", 3, False)
    assert found[2, 10][:3] == (4.5, 900000001, "log")
    assert found[3, 11][:3] == (3.0, 900000002, "archive")
    assert not {(7, 70), (8, None), (9, 9), (6, 60)} & set(found)
    kept_apart = spark.read.parquet(folders[0].path("quarantine_invalid_ratings")).collect()
    assert sorted((r["source"], r["user_id"], *r["reasons"]) for r in kept_apart) == [
        ("archive", 6, "off_scale"), ("dump", 9, "off_scale"), ("log", 7, "off_scale"), ("log", 8, "null_movie"),
    ]


def test_a_damaged_member_gives_no_lines_and_is_recorded(spark):
    lines = "".join(f"{i}::{i % 97}::{i % 5 + 1}::{900000000 + i * 7}\n" for i in range(4000))
    whole = _zip({"d/ratings.dat": lines, "d/movies.dat": MOVIES})
    at = whole.index(b"d/movies.dat")  # the first member's bytes lie before this place
    rows = []
    for i in range(1, 30):
        broken = bytearray(whole)
        broken[60 + i * (at - 120) // 30] ^= 0x5A
        rows.append((i, f"d{i}.zip", dt.datetime(2016, 1, 1), bytes(broken)))
    directory = bytearray(whole)
    directory[directory.rindex(b"PK\x01\x02") + 6] = 99  # asks for an unknown version of the format
    rows.append((30, "version.zip", dt.datetime(2016, 1, 1), bytes(directory)))
    archives = spark.createDataFrame(rows, "archive_id bigint, file_name string, fetched_at timestamp, payload binary")
    found = ingest.ingest_archives(spark, archives, tempfile.mkdtemp(prefix="cinecast-damage-"))
    assert {r["archive_id"] for r in found.damaged.collect()} >= set(range(1, 30))
    assert found.ratings.filter("archive_id < 30").isEmpty()
    assert found.movies.filter("archive_id < 30").count() == 29 * 4
    assert found.status.count() == 30
