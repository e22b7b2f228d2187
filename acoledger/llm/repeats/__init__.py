"""Exact substring deduplication: remove passages that already occur in an earlier document."""
