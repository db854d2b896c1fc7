"""Incremental review monitors over a stream of review files."""
