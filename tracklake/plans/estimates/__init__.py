"""Approximate metrics computed from mergeable sketches, for fast refreshes over a long history."""
