from __future__ import annotations

from contextlib import contextmanager

import pytest

from holdfast.session import build_session
from holdfast.sources.tables import from_records
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Skip the optimizing JIT compiler: its warm-up cost outweighs the benefit on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in reversed(original_conf.items()):
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(settings):
    """Run a test with the query plans used for large inputs."""
    with settings(LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the query plans used for small and large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows (tuples, or dicts that may omit columns)."""

    def create_df(schema: str, rows):
        columns = from_records(spark, [], schema).columns
        return from_records(
            spark,
            [
                row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
                for row in rows
            ],
            schema,
        )

    return create_df
