"""Persist trained models and their evaluation metrics in the lake's `models` directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel

from tillhouse.storage.files import Location
from tillhouse.storage.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore:
    """Storage for one named model in a lake. Writes overwrite the existing model or metrics."""

    lake: Lake
    name: str

    def save(self, model: PipelineModel) -> None:
        model.write().overwrite().save(self._entry("model").path)

    def load(self) -> PipelineModel:
        """Load the saved model.

        Use this for scoring: a freshly fitted model serializes its training summary into tasks.
        """
        return PipelineModel.load(self._entry("model").path)

    def record_quality(self, metrics: Mapping[str, float | None]) -> None:
        self._entry("quality.json").write_text(json.dumps(metrics))
        log.info("%s: %s", self.name, metrics)

    def quality(self) -> dict[str, float | None]:
        return json.loads(self._entry("quality.json").read_text())

    def _entry(self, name: str) -> Location:
        return self.lake.root / "models" / self.name / name
