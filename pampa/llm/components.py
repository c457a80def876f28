"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pampa.session import ship_package


def _columns(batches: Iterator[pa.RecordBatch], *names: str) -> list[np.ndarray]:
    batches = list(batches)
    return [np.concatenate([np.asarray(b[name]) for b in batches]) if batches else np.empty(0, np.int64) for name in names]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from every node of the given links to the smallest node that it reaches by them.

    These are never more than the given links: only a node without others is linked to itself.
    """
    a, b = _columns(batches, "a", "b")
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = index[:len(a)], index[len(a):]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        np.minimum.at(least, high, low)
        while (least != least[least]).any():
            least = least[least]
    kept = (least != np.arange(len(nodes))) | (np.bincount(least, minlength=len(nodes)) == 1)
    yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(nodes[least[kept]])], names=["a", "b"])


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links the larger neighbours ``b`` of each node ``a`` to its smallest one, or to ``a`` if that is smaller.

    ``open`` marks links of nodes that are neither the smallest of their neighbourhood nor linked to one node alone.
    """
    a, b = _columns(batches, "a", "b")
    nodes = np.unique(a)  # every node gets a link to itself, too
    a, b = np.concatenate([a, nodes]), np.concatenate([b, nodes])
    order = np.lexsort([b, a])
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b = a[new], b[new]
    starts = np.flatnonzero(np.diff(a, prepend=a[:1] - 1))
    size = np.diff(starts, append=len(a))
    node, least = a[starts], b[starts]
    unsettled = (least < node) & (size > 2)
    larger = b > a
    yield pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([b[larger], node[unsettled | (least == node)]])),
        pa.array(np.concatenate([np.repeat(least, size)[larger], least[unsettled | (least == node)]])),
        pa.array(np.concatenate([np.repeat(unsettled, size)[larger], unsettled[unsettled | (least == node)]])),
    ], names=["a", "b", "open"])


def merged(links: DataFrame) -> DataFrame:
    """``links`` (``a, b``) with those merged that share their larger node, or meet in its partition."""
    return links.select("a", "b").repartition(F.greatest("a", "b")).mapInArrow(_merge, "a long, b long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it reaches.

    Each round merges the links that meet in a partition, then links every node's larger
    neighbours to its smallest one, until each node is linked to the smallest of its
    component alone.  A round moves the links twice and joins nothing.
    """
    ship_package(links.sparkSession)
    # Nodes with many common neighbours still have a link to one of them from each partition.  Merged once more, few remain.
    links = merged(links)
    while True:
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        near = merged(links).select(ends.alias("_l")).select("_l.a", "_l.b").repartition("a")
        links = near.mapInArrow(_lower, "a long, b long, open boolean").checkpoint()
        if links.where("open").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
