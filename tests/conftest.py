from __future__ import annotations

import os
from unittest.mock import patch
from uuid import uuid4

import pyarrow as pa
import pytest

from quoteloom.operators.strict import VALID_ROW_SCHEMA
from quoteloom.session import build_local_session
from quoteloom.sources.stores import ParquetAppendTable
from quoteloom.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.builders import day, write_tables
from tests.compare import assert_same_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        # Use a large, fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def remote_dir(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only Hadoop can resolve."""
    mount_table = f"t{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def round_trips(spark):
    """Return a helper that runs an action and counts its Py4J calls to the JVM."""

    def count_jvm_calls(action):
        client = spark.sparkContext._gateway._gateway_client
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            action()
        return send_spy.call_count

    return count_jvm_calls


@pytest.fixture
def collected_plans(spark):
    """Return a helper that runs an action and captures the optimized plan of each DataFrame it collects."""

    def capture_plans(action):
        df_class = type(spark.range(0))
        plans = []

        def spy_on(method):
            def wrapper(df):
                plans.append(df._jdf.queryExecution().optimizedPlan())
                return method(df)

            return wrapper

        with patch.multiple(
            df_class, collect=spy_on(df_class.collect), toArrow=spy_on(df_class.toArrow)
        ):
            action()
        return plans

    return capture_plans


@pytest.fixture
def warehouse(tmp_path) -> ParquetAppendTable:
    return ParquetAppendTable(str(tmp_path / "warehouse"), VALID_ROW_SCHEMA)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's output on the given tables, with a four-week Mon-Fri market calendar."""

    def assert_query_result(query, expected, **tables):
        calendar = [
            {"cal_date": day(offset), "is_open": offset % 7 < 5} for offset in range(28)
        ]
        result = query(
            spark, write_tables(tmp_path, {"market_calendar": calendar, **tables})
        ).toArrow()
        assert_same_table(
            result, pa.table(list(map(list, zip(*expected))), schema=result.schema)
        )

    return assert_query_result
