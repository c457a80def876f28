"""pampa: turn web-crawl archives into clean text corpora with Spark.

The library selects captures from crawl indexes by URL pattern, skips URLs
that are already stored, reads only the archive byte ranges it needs,
extracts and cleans each page's main text and writes sharded JSONL corpora
that can be merged, deduplicated by URL and extended incrementally, in batch
or with Structured Streaming.

Every step is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function,
so jobs compose with ``DataFrame.transform`` and Catalyst sees one plan.
"""

__version__ = "0.1.0"
