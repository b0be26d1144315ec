import os

import pytest

from promptaudit.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import LARGE_SCALE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Test jobs are too short to benefit from the optimising JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": jvm_options,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with a few thousand rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables: ties, boundary values, nulls and malformed input."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(1), []),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    """Parametrize over all three datasets, using large-scale settings for the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")
