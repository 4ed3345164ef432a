"""A durable log of completed refresh steps and the run that completed each one."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from tillwise.session import run_concurrently
from tillwise.sources import files

log = logging.getLogger(__name__)

BEGAN, RESUMED = "began", "resumed"


class Journal:
    """Tracks a run's progress using a folder of empty marker files named `<run>.<step>`.

    A step's marker is created only after its table is fully written, so a partial write never counts as
    finished. A new refresh deletes no markers; it ignores those recorded before it started.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool):
        self._spark = spark
        self._folder = folder
        entries = [
            (int(run), step)
            for run, step in (
                name.split(".") for name in files.list_entry_names(spark, folder)
            )
        ]
        start_runs = [run for run, step in entries if step == BEGAN]
        self.run = max((run for run, _ in entries), default=0) + 1
        first_run = start_runs[-1] if resume and start_runs else self.run
        self.finished_in: dict[str, int] = {
            step: run for run, step in entries if run >= first_run
        }
        self.record(BEGAN if first_run == self.run else RESUMED)

    def finish(self, steps: Iterable[str], write_step: Callable[[str], object]) -> None:
        """Run the unfinished steps concurrently, recording each one as it completes."""

        def run_step(step: str) -> None:
            write_step(step)
            self.record(step)
            log.info("Run %d stored %s", self.run, step)

        run_concurrently(
            self._spark,
            run_step,
            [step for step in steps if step not in self.finished_in],
        )

    def record(self, step: str) -> None:
        files.mark(self._spark, f"{self._folder}/{self.run:08d}.{step}")
        self.finished_in[step] = self.run
