"""End-to-end jobs: building, sharding and merging corpora."""
