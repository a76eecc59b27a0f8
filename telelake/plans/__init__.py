"""Jobs that read and write tables: promotion, silver, history, backfill, restart, marts and the daily run."""
