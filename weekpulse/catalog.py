"""Registry of the named queries that can be run against a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekpulse.analytics import queries as analytics
from weekpulse.estimates import queries as estimates
from weekpulse.graph import queries as graph
from weekpulse.models import queries as models
from weekpulse.plans import queries as plans
from weekpulse.quality import queries as quality
from weekpulse.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (reports, plans, quality, analytics, estimates, graph, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
