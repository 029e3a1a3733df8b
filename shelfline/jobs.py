"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import (audience, building_blocks, changes, cleaning_jobs, history, key_discovery, lake, locations,
                             mart, model, monthly, quarantine, replay, reports, similar, warehouse, withdrawal, works)
from shelfline.streaming import deliveries, files, first_arrival

Job = Callable[[SparkSession, str], DataFrame]


def _jobs_of(module, suffix: str = "_job") -> dict[str, Job]:
    return {name[: -len(suffix)]: getattr(module, name) for name in dir(module)
            if name.endswith(suffix) and callable(getattr(module, name))}


def all_jobs() -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in (cleaning_jobs, quarantine, reports, history, warehouse, lake, changes, mart, monthly, key_discovery,
                   audience, locations, works, similar, withdrawal, replay, model, building_blocks, deliveries, files, first_arrival):
        jobs.update(_jobs_of(module))
    return jobs
