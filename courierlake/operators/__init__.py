"""DataFrame operators: keyed dedup, curation joins, ordered per-key sequences."""
