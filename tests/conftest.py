import os

import pytest

from scorewatch.session import build_session
from tests import odd_tables
from tests.support import split_into_files, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a zone with daylight saving and a half-hour offset to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def scattered_dir(odd_dir, tmp_path_factory):
    return split_into_files(odd_dir, tmp_path_factory.mktemp("scattered"), 4)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables.BUILDERS, [])
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "workspace")
