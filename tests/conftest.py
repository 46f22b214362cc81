import os
import re
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.session import build_session, settings
from tests.rough_data import write_empty_copy, write_dirty_copy
from tests.support import LARGE_DATA_CONF, DATASET_CONFS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose expressions that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(sample_dir), dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(Path(sample_dir), dataset_dir)
    return str(dataset_dir)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session", autouse=True)
def only_scalable_plans():
    """Fail large-data tests that write or collect a Cartesian product, nested loop join or row-wise Python UDF."""
    original_write = DataFrame.write.fget
    original_collect = DataFrame.collect

    def validate_plan(df):
        if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search(
                "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
            ), plan
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(lambda df: original_write(validate_plan(df)))
        )
        patch.setattr(
            DataFrame, "collect", lambda df: original_collect(validate_plan(df))
        )
        yield


@pytest.fixture(params=DATASET_CONFS)
def data_dir(spark, request):
    """Yield each dataset's directory with the corresponding Spark configuration applied."""
    with settings(spark, DATASET_CONFS[request.param]):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a landing directory for the test's own input data."""
    return str(tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
