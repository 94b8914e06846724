"""Keyed, aggregated and compacted tables derived from the append-only warehouse."""
