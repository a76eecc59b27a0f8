"""DataFrame-to-DataFrame operators: silver cleansing, staging, enrichment, star schema, checks and reports."""
