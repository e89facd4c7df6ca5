"""Shared Spark session and corpus fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from glossmill.plans import joins
from glossmill.session import build_session, changed_settings
from glossmill.sources.corpus import Corpus
from tests.awkward_corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "glossmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_corpus(spark, data_dir) -> Corpus:
    return Corpus(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="session")
def medium_corpus(spark, data_dir) -> Corpus:
    return Corpus(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def awkward_corpus(spark, data_dir, tmp_path_factory) -> Corpus:
    corpus_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_corpus(data_dir / "sf0.001", corpus_dir)
    return Corpus(spark, str(corpus_dir))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-input plans on small data: salted joins, no broadcasts, no AQE coalescing."""
    with changed_settings(
        spark,
        {
            joins.BROADCAST_LIMIT: "0",
            joins.ROWS_PER_SALT: "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
