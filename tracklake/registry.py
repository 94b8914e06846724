"""All jobs by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tracklake.plans.audit import queries as audit
from tracklake.plans.dashboard import queries as dashboard
from tracklake.plans.estimates import queries as estimates
from tracklake.plans.ingest import queries as ingest
from tracklake.plans.maintenance import queries as maintenance
from tracklake.plans.modelling import queries as modelling
from tracklake.plans.network import queries as network
from tracklake.plans.playlists import queries as playlists
from tracklake.plans.quality import queries as quality
from tracklake.plans.trends import queries as trends
from tracklake.streaming import queries as streaming

_MODULES = (
    ingest,
    streaming,
    quality,
    audit,
    maintenance,
    dashboard,
    trends,
    playlists,
    network,
    estimates,
    modelling,
)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Every public function of a ``queries`` module. Each takes a session and a data folder."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
