"""Registry of the built-in reports and jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdover.plans import (
    admission,
    changes,
    estimates,
    incidents,
    lookups,
    stored,
    streams,
    text,
    versions,
)


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            versions,
            admission,
            incidents,
            text,
            lookups,
            changes,
            estimates,
            stored,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
