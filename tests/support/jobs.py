"""All jobs by name, with date-dependent jobs pinned to the dates of the test data."""

from tracklake.plans import dated
from tracklake.registry import JOBS

DATED_JOBS = {name: getattr(dated, name, job) for name, job in JOBS.items()}
