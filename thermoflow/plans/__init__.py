"""Runnable jobs: each reads the tables in a folder, runs its operators and
returns (and where it has a sink, writes) its result."""
