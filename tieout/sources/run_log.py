"""An audit log of completed steps that also serves as a checkpoint for resuming interrupted jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tieout.sources import storage

RunMetadata = Mapping[str, Any]


class ConflictingRunError(RuntimeError):
    """Raised when a directory contains state from an incompatible run that cannot be resumed."""


@dataclass(frozen=True)
class RunLog:
    """A directory with one small JSON file per completed step. Entries are immutable."""

    spark: SparkSession
    folder: str

    def steps(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in storage.list_names(self.spark, self.folder)
        ]

    def facts(self, step: str) -> RunMetadata | None:
        """Return a step's recorded metadata, or None if it has not completed."""
        path = self._path(step)
        return (
            json.loads(storage.read_file(self.spark, path))
            if storage.exists(self.spark, path)
            else None
        )

    def once(self, step: str, action: Callable[[], RunMetadata | None]) -> RunMetadata:
        """Run a step unless it has already completed, and return its recorded metadata.

        The entry is written after the action, so the action must be idempotent in case it is interrupted.
        """
        metadata = self.facts(step)
        if metadata is None:
            metadata = action() or {}
            storage.create_file(self.spark, self._path(step), json.dumps(metadata))
        return metadata

    def insist(self, step: str, metadata: RunMetadata) -> None:
        """Record metadata such as run parameters, or raise if it conflicts with an existing entry."""
        recorded = self.once(step, lambda: metadata)
        if recorded != metadata:
            raise ConflictingRunError(
                f"{self._path(step)} records {recorded}, but this run has {metadata}"
            )

    def table(self, schema: str) -> DataFrame:
        """Return the recorded metadata as a DataFrame with one row per step."""
        if not self.steps():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.json(self.folder, schema)

    def _path(self, step: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", step):
            raise ValueError(f"a step's name must be a plain file name, got {step!r}")
        return f"{self.folder}/{step}.json"
