"""Readers and writers: landed tables, raw CSV files, snapshots and the master store."""
