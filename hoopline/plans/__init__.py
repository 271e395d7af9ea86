"""Batch jobs that write to a store.

Every job is idempotent: it writes data before recording progress and skips what is already stored,
so an interrupted job can simply be rerun.
"""
