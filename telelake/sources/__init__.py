"""Readers and writers: raw viewing exports, lookups, and day-partitioned tables."""
