"""Readers and writers: raw landing, Parquet layers, served table, topic records, counters."""
