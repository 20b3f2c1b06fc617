"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerlens.session import build_session

SHOP_AND_SEARCH_TABLES = ["products", "customers", "shop_orders", "order_details", "sql_scripts",
                          "questions", "question_labels", "model_replies", "asset_lists"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerlens-test-")
    session = build_session("local[4]", "ledgerlens-tests", 4, {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-case-")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in SHOP_AND_SEARCH_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
