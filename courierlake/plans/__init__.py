"""Jobs: curation, reports, histories and models, each a function of (spark, root)."""
