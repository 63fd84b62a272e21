"""DataFrame-to-DataFrame operators: selection, coverage, enrichment, checks, analytics."""
