import os

import pytest
from pyspark.sql import DataFrameWriter

from hooplake.sources.lake import Lake
from tests.samples import write_dirty_tables
from tests.support import executed_plan, start_session


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the provided test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Write small synthetic tables with a skewed key and dirty data in every column."""
    return write_dirty_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session", params=["data_dir", "hostile_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of every Parquet write in a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
