"""Released and refreshed corpora and rebuilt indexes against plain Python."""

import json
import math
import os
import zlib

import pandas as pd
import pytest

from pampa.jobs import archive, builds
from tests import brute


def _good_captures(base):
    captures = brute.table(base, "capture_index")
    outcomes = brute.capture_outcomes(base)
    captures = captures.assign(status=outcomes["status"].values, text=outcomes["text"].values)
    return captures[captures["status"] == "ok"].to_dict("records")


def _written_lines(folder):
    path = os.path.join(folder, "corpus")
    parts = [open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part-")]
    return {json.loads(line)["url"]: line for part in parts for line in part.split("\n") if line}


def _member(text, compressed=True):
    data = text.encode("utf-8") if isinstance(text, str) else text
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush() if compressed else data


def test_index_rebuilt_from_members(spark):
    # Records made up for this test.
    good = ("WARC/1.0\r\nwarc-target-uri:  http://a.ar/ñ \r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
            "WARC-Target-URI: http://second.ar/\r\n\r\nHTTP/1.1 200 OK\r\nCONTENT-TYPE: Text/HTML; charset=x\r\n\r\n"
            "WARC-Date: body\r\n\r\n").encode() + b"\xff\xfe"
    bare = "WARC/1.0\nWARC-Date: d\n\nHTTP/1.0 404\n\nContent-Type: no/header"
    members = [_member(good), _member(bare), _member(good)[:-3], b"", b"plain"]
    df = spark.createDataFrame([("f", i, bytearray(m)) for i, m in enumerate(members)],
                               "filename string, offset bigint, member binary")
    got = {r.offset: tuple(r)[2:] for r in archive.archive.index_members(df).collect()}
    assert got[0] == (len(members[0]), "http://a.ar/ñ", "2024-01-02T03:04:05Z", "200", "text/html", None)
    assert got[1] == (len(members[1]), None, "d", "404", None, None)
    for i in (2, 3, 4):
        assert got[i] == (len(members[i]), None, None, None, None, "gzip_error")
