"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.plans.claims import queries as claims
from tallyworks.plans.models import queries as models
from tallyworks.plans.profit import queries as profit
from tallyworks.plans.sales import queries as sales
from tallyworks.plans.snapshots import queries as snapshots
from tallyworks.plans.workforce import queries as workforce
from tallyworks.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (profit, sales, claims, snapshots, workforce, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
