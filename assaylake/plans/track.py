"""A resumable pipeline of sequential stages."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from assaylake.sources import filesystem
from assaylake.sources.workspace import Workspace, log

_FINISHED, _UNFINISHED = "finished", "unfinished"


class MissingInputError(FileNotFoundError):
    """Raised when a required upstream output is missing or incomplete."""


@dataclass(frozen=True)
class Stage:
    """A pipeline step that writes to the workspace. ``needs`` names the upstream stage whose output it reads.

    ``inputs`` is a signature of the other files and options it depends on. The stage reruns when this changes.
    """

    run: Callable[[], object]
    needs: str | None = None
    inputs: str = ""


@dataclass(frozen=True)
class Track:
    """Runs ``stages`` in order. A stage is finished only once its completion marker is written, after all outputs."""

    workspace: Workspace
    stages: Mapping[str, Stage]

    def run(self, until: str | None = None) -> list[str]:
        """Run the unfinished stages, up to and including ``until``, and return their names."""
        names = list(self.stages)
        executed_stages = []
        for name in names[: names.index(until) + 1] if until else names:
            if self.is_finished(name):
                log.info("Stage %s is already finished.", name)
            else:
                self.run_stage(name)
                executed_stages.append(name)
        return executed_stages

    def run_stage(self, name: str) -> None:
        """Run one stage, even if it has already finished, and invalidate its downstream stages."""
        stage = self.stages[name]
        if stage.needs and not self.is_finished(stage.needs):
            raise MissingInputError(
                f"Stage {name} needs stage {stage.needs} to be finished."
            )
        self._reopen(name)
        stage.run()
        filesystem.write_text_file(
            self.workspace.spark, self._note(name), f"{_FINISHED} {stage.inputs}"
        )
        log.info("Stage %s finished.", name)

    def is_finished(self, name: str) -> bool:
        """Return whether the stage and all its upstream stages have finished with their current input signatures."""
        stage = self.stages[name]
        marker = filesystem.read_text_file(self.workspace.spark, self._note(name))
        return marker == f"{_FINISHED} {stage.inputs}" and (
            not stage.needs or self.is_finished(stage.needs)
        )

    def progress(self) -> DataFrame:
        """Return one row per ``stage`` with its ``finished`` flag."""
        states = {
            "stage": list(self.stages),
            "finished": [self.is_finished(name) for name in self.stages],
        }
        return self.workspace.spark.createDataFrame(pa.table(states))

    def _reopen(self, name: str) -> None:
        for dependent, stage in self.stages.items():
            if stage.needs == name:
                self._reopen(dependent)
        if filesystem.exists(self.workspace.spark, self._note(name)):
            filesystem.write_text_file(
                self.workspace.spark, self._note(name), _UNFINISHED
            )

    def _note(self, name: str) -> str:
        return self.workspace.path("stages", name)
