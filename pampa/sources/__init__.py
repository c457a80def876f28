"""Scans and sinks: crawl catalog, capture index, archives, corpus files."""
