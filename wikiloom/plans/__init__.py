"""Batch jobs. Each reads and writes a store's tables, so it can be run independently."""
