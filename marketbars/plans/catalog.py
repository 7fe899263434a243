"""Registry of all jobs by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketbars.plans import (
    baskets,
    calendar,
    features,
    forecasts,
    history,
    indicators,
    investing,
    market,
    pairs,
    periods,
    price_files,
    profiles,
    rows,
    streams,
)

_MODULES = (
    price_files,
    history,
    rows,
    profiles,
    calendar,
    indicators,
    periods,
    market,
    baskets,
    pairs,
    features,
    forecasts,
    investing,
    streams,
)


@dataclass(frozen=True)
class Job:
    """A job function and its optional DuckDB reference query."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the job function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def stores_tables(self) -> bool:
        """Whether the job writes its own tables to an ``output_dir``."""
        return "output_dir" in inspect.signature(self.run).parameters


JOBS = {
    name: Job(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
