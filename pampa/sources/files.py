"""Ranged reads from archive files on a filesystem, an object store or HTTP(S).

When archives are stored as files (``{base_uri}/{filename}``) rather than as a
member table, each capture's bytes ``first..last`` are read with one ranged
read.  The reads run in one Arrow-batched Python stage (``mapInArrow``): the
requests are sorted by file and offset inside each partition, so a task opens
each file once and reads forward through it, and nothing is shuffled.

Every read has a timeout.  Only transient failures are retried (timeouts,
dropped connections, HTTP 408, 429 and 5xx), with a growing pause; missing
files, ranges past the end of a file and other refusals are reported at once.
Failures never fail the job: the row gets ``status`` ``fetch_error`` and the
reason in ``error``, and invalid ranges (null ``first``) get ``invalid_range``
without any read.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pampa.session import ship_package
from pampa.sources.archive import FETCH_ERROR, INVALID_RANGE, MAX_VALUE_BYTES, OK, RANGE_TOO_LONG

# HTTP answers worth asking again: timeout, throttling and server errors.
RETRY_HTTP_STATUS = (408, 429, 500, 502, 503, 504)
# An output batch is handed back to Spark once it holds this many bytes.
MAX_BATCH_BYTES = 64 << 20


class TransientReadError(Exception):
    """A read failure that may succeed when tried again."""


class PermanentReadError(Exception):
    """A read failure that trying again cannot fix."""


def retrying(read: Callable[[], bytes], attempts: int, backoff_s: float,
             sleep: Callable[[float], None] = time.sleep) -> tuple[bytes | None, str | None]:
    """Run ``read`` until it succeeds, retrying only transient errors.

    Returns ``(data, None)`` or ``(None, reason)``.
    """
    for attempt in range(1, attempts + 1):
        try:
            return read(), None
        except PermanentReadError as exc:
            return None, str(exc)
        except TransientReadError as exc:
            if attempt == attempts:
                return None, f"gave up after {attempts} attempts: {exc}"
            sleep(backoff_s * attempt)
    return None, "no attempt made"


# ------------------------------------------------------------------ HTTP


def http_range(url: str, first: int, last: int, timeout_s: float,
               opener: Callable = urllib.request.urlopen) -> bytes:
    """Bytes ``first..last`` of ``url`` by an HTTP ``Range`` request; only 206 is accepted."""
    req = urllib.request.Request(url, headers={"Range": f"bytes={first}-{last}"})
    try:
        with opener(req, timeout=timeout_s) as resp:
            status = getattr(resp, "status", None) or resp.getcode()
            if status != 206:
                raise PermanentReadError(f"HTTP {status} instead of 206 for a range request")
            data = resp.read()
    except urllib.error.HTTPError as exc:
        if exc.code in RETRY_HTTP_STATUS:
            raise TransientReadError(f"HTTP {exc.code}") from exc
        raise PermanentReadError(f"HTTP {exc.code}") from exc
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, ConnectionError) as exc:
        raise TransientReadError(str(exc)) from exc
    if len(data) != last - first + 1:
        raise PermanentReadError(f"got {len(data)} bytes, asked for {last - first + 1}")
    return data


# ------------------------------------------------------------ filesystems


def filesystem(base_uri: str, timeout_s: float):
    """A pyarrow filesystem and base path for ``base_uri``, with timeouts where supported."""
    from pyarrow import fs

    if base_uri.startswith("s3://"):
        bucket_path = base_uri[len("s3://"):]
        return fs.S3FileSystem(request_timeout=timeout_s, connect_timeout=timeout_s), bucket_path
    return fs.FileSystem.from_uri(base_uri)


class FileRanges:
    """Ranged reads from one filesystem, keeping the current file open."""

    def __init__(self, base_uri: str, timeout_s: float):
        self.fs, self.base = filesystem(base_uri, timeout_s)
        self.name = None
        self.handle = None
        self.size = 0

    def _open(self, filename: str) -> None:
        if filename == self.name:
            return
        self.close()
        path = self.base.rstrip("/") + "/" + filename.lstrip("/")
        try:
            self.handle = self.fs.open_input_file(path)
        except FileNotFoundError as exc:
            raise PermanentReadError(f"no such file: {filename}") from exc
        except (TimeoutError, ConnectionError) as exc:
            raise TransientReadError(str(exc)) from exc
        except OSError as exc:
            if "not found" in str(exc).lower() or "no such file" in str(exc).lower():
                raise PermanentReadError(f"no such file: {filename}") from exc
            raise TransientReadError(str(exc)) from exc
        except ValueError as exc:
            raise PermanentReadError(f"not a file name: {filename}") from exc
        self.name = filename
        self.size = self.handle.size()

    def read(self, filename: str, first: int, last: int) -> bytes:
        self._open(filename)
        if last >= self.size:
            raise PermanentReadError(f"range ends at {last}, past the end of the file ({self.size} bytes)")
        try:
            data = self.handle.read_at(last - first + 1, first)
        except (TimeoutError, ConnectionError, OSError) as exc:
            self.close()
            raise TransientReadError(str(exc)) from exc
        return data

    def close(self) -> None:
        if self.handle is not None:
            self.handle.close()
        self.name, self.handle, self.size = None, None, 0


# ------------------------------------------------------------------ Spark


def _reader(base_uri: str, timeout_s: float, attempts: int, backoff_s: float):
    is_http = base_uri.startswith(("http://", "https://"))

    def fetch(files: FileRanges | None, name: str | None, first: int | None, last: int | None):
        if first is None or last is None:
            return None, INVALID_RANGE, None
        if name is None:
            return None, FETCH_ERROR, "no file named"
        # Of a range that no value can hold, the last byte tells whether the file has it.
        too_long = last - first >= MAX_VALUE_BYTES
        start = last if too_long else first
        if is_http:
            url = base_uri.rstrip("/") + "/" + urllib.parse.quote(name.lstrip("/"))
            data, error = retrying(lambda: http_range(url, start, last, timeout_s), attempts, backoff_s)
        else:
            data, error = retrying(lambda: files.read(name, start, last), attempts, backoff_s)
        if error is None and too_long:
            return None, RANGE_TOO_LONG, "longer than a binary value can be"
        return data, OK if error is None else FETCH_ERROR, error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None if is_http else FileRanges(base_uri, timeout_s)
        try:
            for batch in batches:
                wanted = zip(*(batch.column(c).to_pylist() for c in ("filename", "first", "last")))
                start, size, rows = 0, 0, []
                for end, (name, first, last) in enumerate(wanted, 1):
                    rows.append(fetch(files, name, first, last))
                    size += len(rows[-1][0] or b"")
                    if size >= MAX_BATCH_BYTES or end == batch.num_rows:
                        raw, status, error = zip(*rows)
                        added = [pa.array(raw, pa.binary()), pa.array(status, pa.string()), pa.array(error, pa.string())]
                        yield pa.RecordBatch.from_arrays(
                            [*batch.slice(start, end - start).columns, *added],
                            names=[*batch.schema.names, "raw", "status", "error"],
                        )
                        start, size, rows = end, 0, []
        finally:
            if files is not None:
                files.close()

    return read_partition


def fetch_file_ranges(requests: DataFrame, base_uri: str, timeout_s: float = 30.0,
                      attempts: int = 3, backoff_s: float = 2.0) -> DataFrame:
    """Read each request's range from ``{base_uri}/{filename}``.

    ``requests`` carries ``filename``, ``first`` and ``last`` (null for an
    invalid range) and any other columns, which are passed through.  Adds
    ``raw`` (null unless ok), ``status`` (``ok``, ``invalid_range``, ``fetch_error``
    or ``range_too_long``) and ``error``.  ``base_uri`` is a local or distributed
    filesystem URI (``file:///``, ``hdfs://``, ``s3://`` ...) or an HTTP(S)
    prefix.  Filter the requests first: the reads happen in Python, where
    Spark cannot push filters or prune columns.
    """
    ship_package(requests.sparkSession)
    schema = T.StructType(
        [*requests.schema.fields,
         T.StructField("raw", T.BinaryType()),
         T.StructField("status", T.StringType()),
         T.StructField("error", T.StringType())]
    )
    ordered = requests.sortWithinPartitions("filename", "first")
    return ordered.mapInArrow(_reader(base_uri, timeout_s, attempts, backoff_s), schema)
