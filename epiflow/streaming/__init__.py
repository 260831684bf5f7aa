"""Structured Streaming jobs: the master and country totals kept current as raw rows
land, and feed health kept current as fetch records land."""
