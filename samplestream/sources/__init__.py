"""Readers and writers: stored tables, CSV exports, JSON feeds and the measurement store."""
