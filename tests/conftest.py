"""Shared fixtures for the Spark session and input table directories."""

import os
from pathlib import Path

import pytest

from tallyworks.session import build_local_session
from tallyworks.sources.tables import SCHEMAS
from tests import made_up

# Use a zone with daylight saving time to expose results that depend on the session time zone.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_local_session(4, conf, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema (or input table name) and tuples."""

    def create_df(schema: str, rows: list[tuple]):
        schema = SCHEMAS.get(schema, schema)
        return spark.createDataFrame(made_up.build_arrow_table(schema, rows), schema)

    return create_df


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Simulate large tables by using many shuffle partitions and disabling broadcast joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "11",
        }
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")
