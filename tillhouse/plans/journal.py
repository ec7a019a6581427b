"""Stage status for a pipeline run, persisted in the lake so a new process can resume the run."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from tillhouse.storage.lake import Lake


class Journal:
    """Append-only run log with one small file per event, named STAGE.ATTEMPT.STATUS."""

    def __init__(self, lake: Lake, run_id: str) -> None:
        self._folder = lake.root / "_runs" / run_id

    def attempts(self, stage: str) -> int:
        """Return how many times the stage has started in this run, across all processes."""
        return self._count(stage, "started")

    def finished(self, stage: str) -> bool:
        return self._count(stage, "finished") > 0

    @contextmanager
    def attempt(self, stage: str) -> Iterator[None]:
        """Record the start of a stage attempt, then whether the block finished or failed."""
        attempt_id = f"{stage}.{self.attempts(stage) + 1}"
        self._record(f"{attempt_id}.started")
        try:
            yield
        except Exception as error:
            self._record(f"{attempt_id}.failed", error=str(error))
            raise
        self._record(f"{attempt_id}.finished")

    def _record(self, filename: str, **details: str) -> None:
        entry = {"at": datetime.now(UTC).isoformat(), **details}
        (self._folder / filename).write_text(json.dumps(entry))

    def _count(self, stage: str, status: str) -> int:
        filenames = self._folder.names()
        return sum(
            name.startswith(f"{stage}.") and name.endswith(f".{status}")
            for name in filenames
        )
