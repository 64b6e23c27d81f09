import os
from pathlib import Path

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import write_table
from watchbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
    )
    os.environ["SPARK_SUBMIT_OPTS"] = (
        f"{os.environ.get('SPARK_SUBMIT_OPTS', '')} {jvm_options}"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Use four cores and retry failed tasks once.
    session = build_session("local[4, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd():
    return build_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd.items():
        write_table(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)
