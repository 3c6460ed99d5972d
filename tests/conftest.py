import os
from pathlib import Path

import pytest

from tallybook.session import build_session
from tallybook.sources.events import flatten
from tests.odd_tables import EdgeCaseTableGenerator, make_arrow_table, write_tables
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use small pages, or thousands of tiny tasks would each allocate and discard a page of many MB.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield spark


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseTableGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)


@pytest.fixture(params=["large", "odd"])
def large_or_odd_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "large" else odd_dir


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from records using the named input table's schema."""
    return lambda name, records: spark.createDataFrame(make_arrow_table(name, records))


@pytest.fixture
def events_of(table):
    """Return a factory that builds a flattened events DataFrame from nested web_events records."""
    return lambda records: flatten(table("web_events", records))
