"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scorewatch.plans import (
    campaign,
    capturing,
    dashboards,
    evaluation,
    features,
    ingestion,
    lifecycle,
    monitoring,
    retraining,
    scoring,
    training,
    validation,
)
from scorewatch.streaming import capture, serving, traffic

_MODULES = (
    ingestion,
    features,
    validation,
    training,
    evaluation,
    scoring,
    campaign,
    capturing,
    monitoring,
    lifecycle,
    retraining,
    dashboards,
    capture,
    traffic,
    serving,
)

# A job is any public function defined in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
