"""DataFrame operators: selection, sharding, deduplication, outcomes, counts."""
