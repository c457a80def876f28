"""Copying selected captures into archive files of one's own, with an index into them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampa.operators.outcomes import RANGE, fetch_captures
from pampa.operators.selection import match_pattern
from pampa.plans.corpus_build import DEFAULT_PATTERN
from pampa.session import qualified, ship_package
from pampa.sources.archive import OK
from pampa.sources.files import filesystem
from pampa.sources.index import with_range

# A new archive file is begun once one holds this many bytes.
FILE_BYTES = 1 << 30
_COPIES = "filename string, first bigint, last bigint, status string, new_filename string, new_offset bigint"


def _writer(root: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = filesystem(root, 60.0)
        out, name, size = None, None, 0
        try:
            for batch in batches:
                names, offsets = [], []
                for raw in batch.column("raw"):
                    if not raw.is_valid:
                        names.append(None)
                        offsets.append(None)
                        continue
                    if out is None or size >= file_bytes:
                        if out is not None:
                            out.close()
                        name, size = f"captures-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{base}/{name}", compression=None)
                    data = raw.as_buffer()
                    out.write(data)
                    names.append(name)
                    offsets.append(size)
                    size += data.size
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in (*RANGE, "status")), pa.array(names, pa.string()), pa.array(offsets, pa.int64())],
                    names=[*RANGE, "status", "new_filename", "new_offset"])
        finally:
            if out is not None:
                out.close()

    return write


def mirror_captures(index: DataFrame, members: DataFrame | str, out_dir: str, pattern: str = DEFAULT_PATTERN,
                    file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copy the byte ranges of pattern-matching captures into new archive files; return the index into these.

    The bytes are copied still compressed and unchecked.  Captures with the same range of a file share one
    copy; other ranges get their own, even if they overlap.  Under ``out_dir`` there are then

    - ``archives``: files of about ``file_bytes`` that hold the copies without gaps.  A task that is run again
      writes new files; those of the lost attempt are in no index and can be deleted,
    - ``index``: the rows of ``index`` with ``filename``, ``offset`` and ``length`` in the new files, for any build
      with ``archives`` as its archive location,
    - ``set_aside``: captures whose range can't be read, with their ``fetch_status``.
    """
    spark = index.sparkSession
    ship_package(spark)
    root, copies_path, index_path = (os.path.join(out_dir, d) for d in ("archives", "copies", "index"))
    root = qualified(spark, root)
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)

    captures = with_range(match_pattern(index, pattern))
    ranges = captures.where("valid").select("filename", "offset", "length", "first", "last").dropDuplicates(list(RANGE))
    fetched = fetch_captures(ranges.select("filename", "offset", "length"), members, [])
    fetched.select(*RANGE, "status", "raw").mapInArrow(_writer(root, file_bytes), _COPIES).write.parquet(copies_path)

    located = captures.join(spark.read.parquet(copies_path).withColumnRenamed("status", "fetch_status"), list(RANGE), "left")
    new = {"filename": F.col("new_filename"), "offset": F.col("new_offset"), "length": F.col("last") - F.col("first") + 1}
    copied = located.where(F.col("fetch_status") == OK)
    copied.select(*(new[c].alias(c) if c in new else F.col(c) for c in index.columns)).write.parquet(index_path)
    failed = located.where(~F.col("fetch_status").eqNullSafe(F.lit(OK)))
    failed.select(*index.columns, F.coalesce("fetch_status", F.lit("invalid_range")).alias("fetch_status")).write.parquet(
        os.path.join(out_dir, "set_aside"))
    return spark.read.parquet(index_path)
