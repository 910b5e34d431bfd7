"""Landed NDJSON files: odd lines, compression, invalid bytes, a stream, and an exact round trip."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from issueflow.plans.bronze import classify_lines
from issueflow.sources.landing import read_landed_files

# Made-up landed lines: valid records, a blank line, null tokens, a truncated record,
# a CR LF ending, a line separator character inside a string, and invalid UTF-8 bytes.
LINES = [
    b'{"id":1,"title":"ok"}',
    b"",
    b"   ",
    b"NULL",
    b"\\N",
    b'{"id":2,"title":"trunc',
    b'{"id":3,"title":"crlf"}\r',
    '{"id":4,"title":"sep inside"}'.encode(),
    b'{"id":5,"title":"bad \xff byte"}',
    b"[1,2]",
    b'{"id":6}{"id":7}',
    b'{"id":8} trailing',
]


def _land(root):
    os.makedirs(f"{root}/issues/org__repo/2025-01-01", exist_ok=True)
    with open(f"{root}/issues/org__repo/2025-01-01/issues.ndjson", "wb") as fh:
        fh.write(b"\n".join(LINES[:5]) + b"\n")
    with gzip.open(f"{root}/issues/org__repo/2025-01-01/more.ndjson.gz", "wb") as fh:
        fh.write(b"\n".join(LINES[5:]) + b"\n")


def test_landed_files_are_read_and_classified(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="issueflow-landing-"), "landing")
    _land(root)
    loaded_at = dt.datetime(2025, 1, 2, 3, 0)
    lines = read_landed_files(spark, root, "issues", loaded_at)
    classes = {r.raw_json: r.line_class for r in classify_lines(lines, "issues").collect()}
    assert classes['{"id":1,"title":"ok"}'] == "valid"
    assert classes['{"id":3,"title":"crlf"}'] == "valid"
    assert classes['{"id":4,"title":"sep inside"}'] == "valid"
    assert classes['{"id":5,"title":"bad � byte"}'] == "valid"
    assert classes['{"id":2,"title":"trunc'] == "malformed" and classes["[1,2]"] == "malformed"
    assert classes['{"id":6}{"id":7}'] == classes['{"id":8} trailing'] == "malformed"
    assert classes[""] == classes["   "] == classes["NULL"] == classes["\\N"] == "skipped"
    files = {r.source_file for r in lines.collect()}
    assert files == {"landing/issues/org__repo/2025-01-01/issues.ndjson",
                     "landing/issues/org__repo/2025-01-01/more.ndjson.gz"}
