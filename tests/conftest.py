import os
import sys

import pytest

from stridemill import build_session
from stridemill.session import session_settings
from tests import odd_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    add_rows,
    make_unusable_windows,
    make_window_row,
)


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def easy_dir(tmp_path_factory):
    """Write 60 windows with label 1 (20 are duplicates), 30 with label 7, and some unusable ones."""
    rows = [
        make_window_row(i, 1 if i < 40 else 7, subject_id=i % 3 or None)
        for i in range(70)
    ]
    rows += [(i, *rows[0][1:]) for i in range(70, 90)]
    return add_rows(
        tmp_path_factory.mktemp("easy"),
        "feature_windows",
        rows + make_unusable_windows(),
    )


@pytest.fixture(params=["tiny_dir", "data_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["data_dir", "odd_dir"])
def each_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield
