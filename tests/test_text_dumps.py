"""Reading raw dump files gives back every line with its 1-based number."""

import os
import tempfile

from pyspark.sql import functions as F

from cinecast.sources.dumps import parse_movie_lines, parse_rating_lines, read_text_dumps


def test_round_trip_with_many_blocks(spark):
    folder = tempfile.mkdtemp(prefix="cinecast-dumps-")
    lines = [f"{i}::{i % 50}::{(i % 10 + 1) / 2}::{900000000 + i}" for i in range(1, 20001)]
    lines[10] = ""
    lines[20] = "not a rating"
    with open(os.path.join(folder, "ratings.dat"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "movies.dat"), "w") as fh:
        fh.write("1::A (2000)::Drama\r\n2::B::Comedy\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_dumps(spark, folder).cache()
        got = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {k: v for k, v in got.items() if k[0] == "ratings.dat"} == {
        ("ratings.dat", i + 1): line for i, line in enumerate(lines)
    }
    assert got[("movies.dat", 1)] == "1::A (2000)::Drama" and got[("movies.dat", 2)] == "2::B::Comedy"
    ratings, quarantine = parse_rating_lines(df.filter(F.col("file_name").endswith("ratings.dat")), ["file_name", "line_no"])
    assert ratings.count() == 19998
    assert sorted((r["line_no"], r["reason"]) for r in quarantine.collect()) == [(11, "blank"), (21, "field_count")]


def test_no_line_ending_passes_for_a_digit(spark):
    endings = ["\r\r", "\u0085", "\u2028", "\u2029", "\n"]
    rows = [(i, f"1::2::3::4{end}") for i, end in enumerate(endings)]
    rows += [(10, "1::2::3::4\r"), (11, "1\u2028::2::3::4"), (12, "99999999999999999999::2::3::4"), (13, "1::2::3.::4")]
    lines = spark.createDataFrame(rows, "line_no int, line string")
    ratings, quarantine = parse_rating_lines(lines, ["line_no"])
    assert [r["line_no"] for r in ratings.collect()] == [10]
    assert {r["reason"] for r in quarantine.collect()} == {"bad_number"}
    movies = spark.createDataFrame(
        [(1, "7::A::Drama\r"), (2, "7\u0085::A::Drama"), (3, "7\r")], "line_no int, line string"
    )
    found = {r["line_no"]: (r["movie_id"], r["genres"]) for r in parse_movie_lines(movies, ["line_no"]).collect()}
    assert found == {1: (7, "Drama"), 2: (None, "Drama"), 3: (7, "")}
