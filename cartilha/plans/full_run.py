"""Run the build, train and act stages as a pipeline that can resume after any interruption."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cartilha.models.learners import Learner
from cartilha.plans.act.report import publish_decisions
from cartilha.plans.act.risk import MAP_ARTIFACT, RANKING_ARTIFACT
from cartilha.plans.act.segments import SEGMENTS_ARTIFACT
from cartilha.plans.act.targets import SHORTFALLS_ARTIFACT
from cartilha.plans.assemble.features import (
    FEATURES_ARTIFACT,
    Features,
    write_feature_table,
    get_or_build_features,
)
from cartilha.plans.assemble.published import latest_targets
from cartilha.plans.train.release import PREDICTIONS_ARTIFACT, ModelRelease
from cartilha.plans.train.scores import CHOSEN_MODEL
from cartilha.registry import job
from cartilha.session import create_local_df
from cartilha.sources import schemas
from cartilha.sources.files import CommitLog
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

log = logging.getLogger(__name__)

TARGETS_ARTIFACT = "latest_targets"

# Stages in execution order, mapped to their output tables.
STAGES = {
    "build": (FEATURES_ARTIFACT, TARGETS_ARTIFACT),
    "train": (PREDICTIONS_ARTIFACT,),
    "act": (RANKING_ARTIFACT, SHORTFALLS_ARTIFACT, MAP_ARTIFACT, SEGMENTS_ARTIFACT),
}
PARQUET_SCHEMAS = {
    TARGETS_ARTIFACT: schemas.LATEST_TARGETS,
    MAP_ARTIFACT: schemas.MAP_LAYER,
}


class PipelineRunner:
    """Run pipeline stages and track their completion in a commit log.

    Stages exchange data only through the workspace. Before a stage writes anything, it and all
    downstream stages are marked incomplete, so partial or stale artifacts never count as complete.
    """

    def __init__(
        self, sources: Sources, workspace: Workspace, learner: Learner = CHOSEN_MODEL
    ):
        self.sources = sources
        self.workspace = workspace
        self.learner = learner
        self._journal = CommitLog(workspace.spark, workspace.path("finished_stages"))
        self._work = {"build": self._build, "train": self._train, "act": self._act}

    def finished(self) -> list[str]:
        """Return the stages completed in this workspace for this source."""
        entry = self._journal.latest()
        return (
            entry["stages"]
            if entry and entry["source"] == self.sources.location
            else []
        )

    def resume(self) -> None:
        """Run all incomplete stages."""
        for stage in list(STAGES)[len(self.finished()) :]:
            self.run(stage)

    def run(self, stage: str) -> None:
        """Run one stage, even if it has already run. All upstream stages must be complete."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        upstream_stages = list(STAGES)[: list(STAGES).index(stage)]
        if missing := [name for name in upstream_stages if name not in self.finished()]:
            raise RuntimeError(
                f"Stage {stage} needs {' and '.join(missing)} to finish first"
            )
        self._record(upstream_stages)
        log.info("Running stage %s in %s", stage, self.workspace.root)
        self._work[stage]()
        self._record([*upstream_stages, stage])

    def manifest(self) -> DataFrame:
        """List the artifacts of completed stages, with row counts read from storage."""
        row_counts = [
            (artifact, stage, self._read(artifact).count())
            for stage in self.finished()
            for artifact in STAGES[stage]
        ]
        schema = "artifact string, stage string, row_count bigint"
        return create_local_df(self.workspace.spark, row_counts, schema)

    def _build(self) -> None:
        write_feature_table(self.sources, self.workspace)
        self.workspace.write_table(TARGETS_ARTIFACT, latest_targets(self.sources))

    def _train(self) -> None:
        features = Features.from_table(self._read(FEATURES_ARTIFACT))
        ModelRelease.train(self.sources, self.workspace, features, self.learner)

    def _act(self) -> None:
        inputs = map(
            self._read, (PREDICTIONS_ARTIFACT, FEATURES_ARTIFACT, TARGETS_ARTIFACT)
        )
        publish_decisions(*inputs, self.sources, self.workspace)

    def _read(self, artifact: str) -> DataFrame:
        if artifact == FEATURES_ARTIFACT:
            return get_or_build_features(self.sources, self.workspace)
        if artifact == PREDICTIONS_ARTIFACT:
            return ModelRelease.current(self.sources, self.workspace).predictions()
        if artifact in PARQUET_SCHEMAS:
            return self.workspace.read_table(artifact, PARQUET_SCHEMAS[artifact])
        return self.workspace.read_csv(artifact)

    def _record(self, stages: list[str]) -> None:
        self._journal.append({"source": self.sources.location, "stages": stages})


@job
def full_run_with_restart(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    stage: str | None = None,
    learner: Learner = CHOSEN_MODEL,
) -> DataFrame:
    """Run or resume the build, training and decision report stages, or rerun a single ``stage``."""
    runner = PipelineRunner(
        Sources(spark, source), Workspace(spark, output_dir), learner
    )
    if stage:
        runner.run(stage)
    else:
        runner.resume()
    return runner.manifest()
