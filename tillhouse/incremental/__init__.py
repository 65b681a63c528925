"""Incremental jobs that apply change batches to stored tables, writing only the changed rows.

Each job compares its batch with the table and commits once, so replayed, interrupted and out-of-order batches are safe.
"""
