"""Streaming jobs stopped and resumed on the same checkpoint end where the batch jobs do."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cinecast.operators.cleaning import invalid_ratings, latest_valid_ratings
from cinecast.plans.ingest import ingest_archives, read_ingested
from cinecast.sources.tables import read_archives
from cinecast.streaming.archives import archive_stream, run_archive_ingest_stream


def _split_events(data_root: str, parts: int) -> tuple[str, list[pa.Table]]:
    table = pq.read_table(os.path.join(data_root, "odd", "rating_events.parquet"))
    step = -(-table.num_rows // parts)
    return tempfile.mkdtemp(prefix="cinecast-stream-src-"), [table.slice(i * step, step) for i in range(parts)]


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _multiset(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archive_stream_matches_batch_ingest(spark):
    # Archive contents are made up for the test.
    a = _zip({"a/ratings.dat": "1::10::4::900000000\nbad\n", "a/movies.dat": "10::Alpha (1995)::Drama\n"})
    b = _zip({"b/ratings.dat": "2::11::3.5::900000001\n"})
    batches = [
        [(1, "a.zip", dt.datetime(2016, 1, 1), a), (2, "b.zip", dt.datetime(2016, 1, 2), b[:10])],
        [(3, "a.zip", dt.datetime(2016, 2, 1), a), (4, "b.zip", dt.datetime(2016, 2, 2), b)],
    ]
    src = tempfile.mkdtemp(prefix="cinecast-archive-src-")
    out = tempfile.mkdtemp(prefix="cinecast-archive-out-")
    schema = pa.schema([("archive_id", pa.int64()), ("file_name", pa.string()), ("fetched_at", pa.timestamp("us")),
                        ("payload", pa.binary())])
    for i, rows in enumerate(batches):
        cols = list(zip(*rows))
        table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
        pq.write_table(table, os.path.join(src, f"archives-{i}.parquet"))
        run_archive_ingest_stream(archive_stream(spark, f"{src}/archives-*.parquet"), out)
    streamed = _rows(read_ingested(spark, out).ratings, ["archive_id", "line_no", "user_id", "rating"])
    pq.write_table(pa.concat_tables([pq.read_table(os.path.join(src, f"archives-{i}.parquet")) for i in range(2)]),
                   os.path.join(src, "archives.parquet"))
    batch_out = tempfile.mkdtemp(prefix="cinecast-archive-batch-")
    batch = _rows(ingest_archives(spark, read_archives(spark, src), batch_out).ratings,
                  ["archive_id", "line_no", "user_id", "rating"])
    assert streamed == batch == [(1, 1, 1, 4.0), (4, 1, 2, 3.5)]
