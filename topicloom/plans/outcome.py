"""What every batch job returns and logs."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import DataFrame

from topicloom.errors import TooLittleData
from topicloom.sources.store import Store

log = logging.getLogger("topicloom")


@dataclass(frozen=True)
class Outcome:
    """A job's main result, and the counts and remarks that it reports."""

    rows: DataFrame
    report: dict[str, object] = field(default_factory=dict)


def job(columns_if_skipped: str | None = None) -> Callable:
    """Time a job and log its report.

    A job that fits a model names the columns of its result. If it then meets too little data, it
    has published nothing, and it reports that with an empty result instead of failing.
    """

    def decorate(run: Callable[..., Outcome]) -> Callable[..., Outcome]:
        @wraps(run)
        def timed(store: Store, *args, **kwargs) -> Outcome:
            started = time.monotonic()
            try:
                outcome = run(store, *args, **kwargs)
            except TooLittleData as reason:
                if columns_if_skipped is None:
                    raise
                nothing = store.spark.createDataFrame([], columns_if_skipped)
                outcome = Outcome(nothing, {"skipped": str(reason)})
            log_report(run.__name__, outcome.report, started)
            return outcome

        return timed

    return decorate


def log_report(name: str, report: dict[str, object], started: float) -> None:
    """Add the elapsed time to a report and log it, as a warning if a fit was skipped."""
    report["seconds"] = round(time.monotonic() - started, 1)
    level = logging.WARNING if "skipped" in report else logging.INFO
    log.log(
        level,
        "%s: %s",
        name,
        ", ".join(f"{key}={value}" for key, value in report.items()),
    )
