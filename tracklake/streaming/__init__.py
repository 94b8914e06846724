"""Structured Streaming versions of the batch jobs.

Every job can be stopped at any point and restarted with the same output directory without losing or
duplicating rows. No job uses a watermark: loads arrive days late, and late rows are never dropped.
"""
