import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pricewright.plans.multimodal import model_path
from pricewright.runtime.session import build_session
from pricewright.sources.tables import DataFolder
from tests.shop import SyntheticCatalog, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with a fractional-hour UTC offset exposes any accidental use of local time.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def shop() -> SyntheticCatalog:
    return SyntheticCatalog()


@pytest.fixture(scope="session")
def shop_dir(spark, shop, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), shop.tables)


@pytest.fixture(scope="session")
def data(spark, shop_dir) -> DataFolder:
    return DataFolder(spark, shop_dir)


@pytest.fixture(scope="session")
def training_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="session")
def make_frame(spark):
    def create_dataframe(rows, ddl: str):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_dataframe


@pytest.fixture(scope="module")
def pool():
    """Let slower test modules run queries concurrently, since job scheduling dominates run time on tiny tables."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so that joins are planned as they would be for large tables on a cluster."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
