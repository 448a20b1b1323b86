"""End-to-end tests that run the jobs from the command line against files on disk."""

import csv
import logging
import re
from pathlib import Path

import pytest
from styledrift.operators.features import convert_vector
from styledrift.plans.staged import Stage, run_stages
from styledrift.queries import effects
from styledrift.schemas import RAW_COLUMNS
from styledrift.sources.filesystem import write_text_file


def write_export(path: Path, rows, columns=RAW_COLUMNS) -> Path:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, restval="extra")
        writer.writeheader()
        writer.writerows(rows)
    return path


class TestStages:
    @pytest.fixture
    def attempt(self, spark, tmp_path):
        def attempt(stop_at=None, source="here", b_options=(), **options):
            def stub_job(spark, source, output_dir, *_):
                if Path(output_dir).name == stop_at:
                    raise InterruptedError
                write_text_file(spark, f"{output_dir}/_SUCCESS", "")

            stages = [
                Stage("a", stub_job, source),
                Stage("b", stub_job, "a", b_options),
                Stage("c", stub_job, "b"),
            ]
            return run_stages(spark, stages, str(tmp_path), **options)

        return attempt

    def test_resume_starts_from_interrupted_stage(self, attempt):
        with pytest.raises(InterruptedError):
            attempt(stop_at="b")
        with pytest.raises(RuntimeError, match="needs the finished stages"):
            attempt(only="c")
        assert attempt(resume=True) == ["b", "c"]
        assert attempt(resume=True) == []
        assert attempt() == ["a", "b", "c"]

    def test_rerunning_stage_invalidates_downstream_stages(self, attempt):
        attempt()
        assert attempt(only="a") == ["a"]
        assert attempt(resume=True) == ["b", "c"]

    def test_interrupted_overwrite_leaves_stage_incomplete(self, attempt):
        attempt()
        with pytest.raises(InterruptedError):
            attempt(stop_at="a")
        assert attempt(resume=True) == ["a", "b", "c"]

    def test_source_or_option_change_reruns_dependent_stages(self, attempt):
        attempt()
        with pytest.raises(RuntimeError, match="same inputs"):
            attempt(only="c", source="elsewhere")
        assert attempt(resume=True, b_options=(1990,)) == ["b", "c"]
        assert attempt(resume=True, b_options=(1990,), source="elsewhere") == [
            "a",
            "b",
            "c",
        ]

    def test_source_content_change_reruns_all_stages(self, attempt, tmp_path):
        source_dir = tmp_path / "delivery"
        (source_dir / "late").mkdir(parents=True)
        for relative_path, content in [
            ("first.csv", "1"),
            ("late/second.csv", "2"),
            ("first.csv", "1,3"),
        ]:
            (source_dir / relative_path).write_text(content)
            assert attempt(resume=True, source=str(source_dir)) == ["a", "b", "c"]
            assert attempt(resume=True, source=str(source_dir)) == []

    def test_missing_success_marker_reruns_stage(self, attempt, tmp_path):
        attempt()
        (tmp_path / "b" / "_SUCCESS").unlink()
        assert attempt(resume=True) == ["b", "c"]

    def test_rejects_unknown_stage(self, attempt):
        with pytest.raises(ValueError, match="stage must be one of"):
            attempt(only="d")
