from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelflens.runtime import build_session
from tests.support.tables import AdversarialTables, write_data_dir

SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn512m -XX:ReservedCodeCacheSize=512m",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", SMALL_DATA_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make_folder(data_root, tmp_path_factory):
    """Return a factory that writes a data directory from lists of rows, keyed by table name."""
    return lambda **tables: write_data_dir(
        tmp_path_factory.mktemp("tables"), data_root / "sf0.001", **tables
    )


@pytest.fixture(scope="session")
def tangled_dir(make_folder) -> str:
    return make_folder(**AdversarialTables(seed=1).tables())


@pytest.fixture(scope="session", params=["sample", "tangled"])
def data_dir(request, data_root, tangled_dir) -> str:
    """Parametrize a test over the sample tables and small synthetic tables full of edge cases."""
    return str(data_root / "sf0.01") if request.param == "sample" else tangled_dir


@pytest.fixture(scope="session")
def large_data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Record the physical plan of each DataFrame that is collected, counted or checkpointed during one test."""
    plans, df_class = [], type(spark.range(0))

    def record_plan(action):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(df_class, name, record_plan(getattr(df_class, name)))
    return plans
