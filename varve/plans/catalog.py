"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from varve.plans import (
    chains,
    estimates,
    facts,
    history,
    identity,
    landing,
    quality,
    reports,
    silver,
    streams,
    upkeep,
)

MODULES = (
    landing,
    chains,
    silver,
    history,
    facts,
    upkeep,
    quality,
    reports,
    streams,
    identity,
    estimates,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``MODULES``, keyed by name in definition order."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
