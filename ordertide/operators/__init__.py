"""DataFrame operators: ingest routing, enrichment joins, nesting, totals, audits, sampling, preview."""
