"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugelake.plans import (
    alerts,
    audits,
    detection,
    layers,
    learning,
    maintenance,
    monitors,
    quality,
    signals,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        layers,
        maintenance,
        audits,
        quality,
        detection,
        signals,
        alerts,
        monitors,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
