"""Writers: the typed shop database, the stored order summary and the data dictionary."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlens.plans import catalog, shop_reports
from ledgerlens.sources.store import shop_database_build
from tests.helpers import assert_same, rows_of


def test_shop_database_build_law_and_rerun(spark, odd):
    first = {r.table_name: r for r in shop_database_build(spark, odd).collect()}
    assert set(first) == {"Products", "Customers", "Orders", "OrderDetails"}
    for r in first.values():
        assert r.rows_read == r.rows_loaded + r.rows_dropped + r.rows_rejected
    keys = {"Products": "product_id", "Customers": "customer_id", "Orders": "order_id",
            "OrderDetails": "order_detail_id"}
    for table, key in keys.items():
        stored = spark.table(f"ECommerceDB.{table}")
        assert stored.count() == stored.select(key).distinct().count() == first[table].rows_loaded
        assert stored.filter(F.col(key).isNull()).count() == 0
    assert dict(spark.table("ECommerceDB.Products").dtypes)["product_name"] in ("string", "varchar(100)")
    again = {r.table_name: tuple(r) for r in shop_database_build(spark, odd).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}


def test_order_summary_table_reads_back(spark, odd):
    stored = rows_of(shop_reports.order_summary_table(spark, odd))
    assert_same(stored, rows_of(shop_reports.order_summary(spark, odd)))
    assert_same(rows_of(shop_reports.order_summary_table(spark, odd)), stored)


def test_dictionary_json(spark, odd, scratch_dir):
    out = scratch_dir + "/dictionary"
    d = catalog.data_dictionary_json(spark, odd, out)
    rows = d.collect()
    assert len(rows) == catalog.extract_tables(spark, odd).count()
    entry = json.loads(rows[0].entry)
    assert {"table_name", "columns", "primary_key", "foreign_keys", "purpose", "source_tables"} <= set(entry)
    assert catalog.data_dictionary_json(spark, odd, out).count() == len(rows)
