"""Test that query plans that process every row scale to large tables."""

import os
import re
from pathlib import Path

import pytest
from styledrift.operators.bands import count_bands
from styledrift.operators.cleaning import clean_tracks, with_outcome
from styledrift.operators.decomposition import fit_pca, project
from styledrift.operators.evaluation import repartition_if_few_files
from styledrift.operators.novelty import score_novelty
from styledrift.sources.tables import read_table, table_path

# HotSpot does not JIT-compile longer methods, and interpreting them is about ten times slower.
MAX_JIT_METHOD_BYTES = 8000


def test_repartitions_only_scans_with_low_parallelism(spark, sample_dir, with_settings):
    small_df = read_table(spark, sample_dir, "tracks")
    range_df = spark.range(1000, numPartitions=2)
    assert (
        repartition_if_few_files(small_df) is small_df
        and repartition_if_few_files(range_df) is range_df
    )
    half_file_bytes = os.path.getsize(table_path(sample_dir, "tracks")) // 2 + 1
    with_settings({"spark.sql.files.maxPartitionBytes": str(half_file_bytes)})
    two_split_df = read_table(spark, sample_dir, "tracks")
    assert repartition_if_few_files(two_split_df).rdd.getNumPartitions() == max(
        spark.sparkContext.defaultParallelism, 2
    )


def count_input_records(spark, job_group):
    """Return the total number of input records across all retained stages of a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )
