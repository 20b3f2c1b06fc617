"""Tables of intermediate results in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import checkpoint_root


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table under ``spark.checkpoint.dir`` and read it back.

    What follows reads the table, so a lost executor costs only the tasks that
    it was running.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tree_total(parts: RDD, add: Callable[[Any, Any], Any], nothing: Any) -> Any:
    """Combine values of a fixed size in a tree of tasks, so that the driver gets one of them; ``nothing`` if there are none."""
    n = parts.getNumPartitions()
    while n > 1:
        n = -(-n // 8)
        parts = parts.mapPartitionsWithIndex(lambda i, values, n=n: ((i % n, v) for v in values)).reduceByKey(add, n).values()
    last = parts.collect()
    return reduce(add, last) if last else nothing
