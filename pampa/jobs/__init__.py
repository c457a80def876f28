"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``crawl_catalog``, ``url_patterns``, ``capture_index``, ``archive_members``,
``stored_corpus``, ``pages``, ``documents``) and returns a DataFrame.  Jobs
that write (corpus shards, merged files, streaming outputs) write into a
fresh folder under the session's ``spark.checkpoint.dir``.

The jobs live in modules by subject (``text``, ``index``, ``selection``,
``archive``, ``corpus``, ``builds``, ``streams``) and are all importable from
here.
"""

from pampa.jobs.archive import (
    archive_reference_check,
    capture_outcomes,
    decode_records,
    decode_records_latin1,
    export_raw_ranges,
    failures_by_file,
    mirror_captures,
    range_fetch,
    rebuild_capture_index,
    record_payload,
    text_length_quantiles,
)
from pampa.jobs.builds import (
    build_clean_corpus,
    build_raw_corpus,
    corpus_release,
    recover_lost_pages,
    refresh_corpus,
    run_stats,
    shard_sizes,
    sharded_write,
    trial_run,
    withdraw_sites,
    worker_shard,
)
from pampa.jobs.index import (
    catalog_captures,
    catalog_order,
    first_crawl,
    index_quarantine,
    index_scan,
    match_key,
    range_requests,
    reversed_host_index,
    select_crawl,
)
from pampa.jobs.selection import (
    approx_distinct_urls,
    approx_top_hosts,
    assign_shards,
    crawl_changes,
    crawl_coverage,
    crawl_plan,
    dedup_before_fetch,
    match_counts,
    pattern_match_counts,
    pattern_validation,
    pending_by_crawl,
    skip_stored,
    server_pattern_match,
    url_pattern_match,
    url_shards,
)
from pampa.jobs.streams import (
    incremental_ingest,
    stream_capture_outcomes,
    stream_match_counts,
    stream_merge_corpus,
    stream_stored_urls,
)
from pampa.jobs.tables import DEFAULT_PATTERN, DEFAULT_SHARDS
