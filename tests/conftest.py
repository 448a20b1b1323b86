import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path

import pytest

from styledrift.session import build_session
from styledrift.sources.tables import local_frame
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(local_frame, spark)


@pytest.fixture
def with_settings(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = spark.conf.getAll
    overridden_keys = []

    def override_conf(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield override_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized shared sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("awkward"), datasets.awkward())


@pytest.fixture(scope="session")
def single_row_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("single_row"), datasets.make_truncated_tables(1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("empty"), datasets.make_truncated_tables(0)
    )


@pytest.fixture(params=["sample", "awkward", "single_row", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over all dataset directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results_everywhere(spark, sample_dir, awkward_dir, single_row_dir, empty_dir):
    """Run a query on all datasets concurrently, since query planning dominates runtime on tables this small."""

    def evaluate_query(query, dataset_dir):
        df = query(spark, dataset_dir)
        return spark.createDataFrame(df.toArrow(), df.schema)

    @cache
    def run_on_all_datasets(query):
        with ThreadPoolExecutor() as pool:
            dataset_dirs = (sample_dir, awkward_dir, single_row_dir, empty_dir)
            return {
                dataset_dir: pool.submit(evaluate_query, query, dataset_dir)
                for dataset_dir in dataset_dirs
            }

    return run_on_all_datasets


@pytest.fixture
def result_of(results_everywhere, data_dir):
    """Return a function that gets a query's result for ``data_dir``."""
    return lambda query: results_everywhere(query)[data_dir].result()


@pytest.fixture(params=["sample", "awkward"])
def full_dir(request) -> str:
    """Parametrize a test over the datasets that are large enough for model fitting."""
    return request.getfixturevalue(f"{request.param}_dir")
