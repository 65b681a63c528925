import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    NON_DEFAULT_SETTINGS,
    get_sample_data_dir,
    write_tables,
)
from tillhouse.session import build_session, settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny stages, on which the optimising JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, odd_tables, empty_tables):
    """Yield the sample, edge-case or empty data directory.

    The edge-case run also exercises the large-data code paths and uses non-default session settings.
    """
    with settings(
        spark,
        LARGE_DATA_SETTINGS | NON_DEFAULT_SETTINGS if request.param == "odd" else {},
    ):
        yield {
            "sample": get_sample_data_dir("sf0.001"),
            "odd": odd_tables,
            "empty": empty_tables,
        }[request.param]
