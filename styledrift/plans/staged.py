"""Pipelines whose stages share data only through stored tables and can resume at any stage boundary."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from styledrift.operators.cleaning import CleaningRules
from styledrift.plans.clustering import (
    CLUSTERED_TRACKS,
    ClusterStudy,
    cluster_catalogue,
)
from styledrift.plans.ingest import clean_catalogue
from styledrift.plans.novelty import Study, study_catalogue, study_vectors
from styledrift.sources.exports import ExportFormat
from styledrift.sources.filesystem import (
    fingerprint_files,
    is_finished,
    read_text_file,
    write_text_file,
)

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A call to ``job(spark, source, stage_dir, *options)``, where ``stage_dir`` is ``name`` under the pipeline output.

    The job either writes a single table to that directory or returns the reports it wrote under it.
    """

    name: str
    job: Callable
    source: str
    options: tuple = ()

    @property
    def inputs(self) -> list[str]:
        """The values that determine the stage's output, apart from its upstream stages."""
        return [self.name, self.job.__name__, self.source, repr(self.options)]


def _get_completed_stage_records(
    spark: SparkSession,
    stages: Sequence[Stage],
    manifest_path: str,
    fingerprint: str | None,
) -> list[str]:
    """Return the manifest lines for the leading stages whose inputs are unchanged and whose tables are complete."""
    records = []
    # Ignore an unterminated last line, which indicates an interrupted write.
    for stage, line in zip(
        stages, read_text_file(spark, manifest_path).split("\n")[:-1]
    ):
        record = json.loads(line) if line.startswith("{") else {}
        if not records and fingerprint not in (None, record.get("source_files")):
            break
        if record.get("inputs") != stage.inputs or not all(
            is_finished(spark, table) for table in record["tables"]
        ):
            break
        records.append(f"{line}\n")
    return records


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    output: str,
    only: str | None = None,
    resume: bool = False,
) -> list[str]:
    """Run the stages in order, or ``only`` one of them, and return the names of those that ran.

    A manifest in ``output`` lists the completed stages with their sources, options and tables. Before a stage starts,
    it and all downstream stages are removed from the manifest, so no stage reads partially written or stale tables.
    ``resume`` skips completed stages up to the first whose source or options changed or whose tables are incomplete.
    Changes to the first stage's source files invalidate all stages, but deleting that source entirely does not.
    """
    names = [stage.name for stage in stages]
    if only is not None and only not in names:
        raise ValueError(f"stage must be one of {names}, not {only!r}")
    manifest_path = f"{output}/_FINISHED_STAGES"
    fingerprint = fingerprint_files(spark, stages[0].source)
    completed_records = _get_completed_stage_records(
        spark, stages, manifest_path, fingerprint
    )
    executed_names = []
    for position, stage in enumerate(stages):
        if only not in (None, stage.name):
            continue
        if len(completed_records) < position:
            raise RuntimeError(
                f"Stage {stage.name} needs the finished stages {names[:position]}, with the same inputs"
            )
        if resume and len(completed_records) > position:
            logger.info("Skipping the finished stage %s", stage.name)
            continue
        del completed_records[position:]
        write_text_file(spark, manifest_path, "".join(completed_records))
        stage_dir = f"{output}/{stage.name}"
        result = stage.job(spark, stage.source, stage_dir, *stage.options)
        table_paths = (
            [f"{stage_dir}/{report}" for report in result]
            if isinstance(result, dict)
            else [stage_dir]
        )
        completed_records.append(
            json.dumps(
                {
                    "inputs": stage.inputs,
                    "source_files": fingerprint,
                    "tables": table_paths,
                }
            )
            + "\n"
        )
        write_text_file(spark, manifest_path, "".join(completed_records))
        executed_names.append(stage.name)
    return executed_names


@dataclass(frozen=True)
class Chain:
    """Options for all stages. A pipeline without clustering uses only the ``reduction`` field of ``clusters``."""

    source_format: ExportFormat = "csv"
    rules: CleaningRules = CleaningRules()
    clusters: ClusterStudy = ClusterStudy()
    study: Study = Study()


def build_novelty_stages(
    source: str, output: str, config: Chain = Chain()
) -> list[Stage]:
    """Build the stages that ``clean`` a raw export and run the novelty ``study`` on the clean table."""
    return [
        Stage("clean", clean_catalogue, source, (config.source_format, config.rules)),
        Stage(
            "study",
            study_catalogue,
            f"{output}/clean",
            (config.study, config.clusters.reduction),
        ),
    ]


def build_clustered_novelty_stages(
    source: str, output: str, config: Chain = Chain()
) -> list[Stage]:
    """Build the stages that ``clean`` and ``cluster`` a raw export, then run the ``study`` on the stored projections."""
    return [
        Stage("clean", clean_catalogue, source, (config.source_format, config.rules)),
        Stage("cluster", cluster_catalogue, f"{output}/clean", (config.clusters,)),
        Stage(
            "study",
            study_vectors,
            f"{output}/cluster/{CLUSTERED_TRACKS}",
            (config.study,),
        ),
    ]
