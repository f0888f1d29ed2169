"""Registry of built-in jobs by name. Each takes a session and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tablefollow.audit import jobs as audit
from tablefollow.config import jobs as config
from tablefollow.fleet import jobs as fleet
from tablefollow.loads import jobs as loads
from tablefollow.logs import jobs as logs
from tablefollow.monitoring import jobs as monitoring
from tablefollow.plans import jobs as plans
from tablefollow.streaming import jobs as streaming
from tablefollow.sync import jobs as sync
from tablefollow.sync import procedures

_MODULES = (
    sync,
    procedures,
    fleet,
    loads,
    plans,
    config,
    monitoring,
    logs,
    audit,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
