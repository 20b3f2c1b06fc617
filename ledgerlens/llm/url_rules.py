"""Allow and block rules for URLs, found by a sort-merge range join.

A host is written from its last label to its first, so that the URLs that a
rule covers lie in one interval of the sorted keys. Rules and keys are sorted
together and swept once. Each rule carries the stack of rules whose intervals
are open where its own begins, so the last rule before a key tells all rules
that the key can lie in.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN = "array<struct<size: int, start: string, rule: string, verdict: string>>"


class Rule(NamedTuple):
    """A verdict on a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _sort_key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".\x01"), path)


def _open_rules(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """Rules in order of their keys (start), each with the stack of rules open there, its own included.

    The rules are a list that the caller holds, so one row has room for them.
    """
    size = F.length("host") + F.length("path")
    listed = spark.createDataFrame(rules, "verdict string, host string, path string").select(
        F.struct(_sort_key(F.lower("host"), F.col("path")).alias("start"), size.alias("size"), F.concat("host", "path").alias("rule"), "verdict").alias("r"))

    def push(done: Column, r: Column) -> Column:
        above = F.coalesce(F.get(done, F.size(done) - 1)["open"], F.array().cast(OPEN))
        still = F.filter(above, lambda o: F.startswith(r["start"], o["start"]))
        own = F.struct(r["size"].alias("size"), r["start"].alias("start"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))
        return F.concat(done, F.array(F.struct(r["start"].alias("start"), F.concat(still, F.array(own)).alias("open"))))

    nothing = F.array().cast(f"array<struct<start: string, open: {OPEN}>>")
    return listed.agg(F.array_sort(F.collect_set("r")).alias("rules")).select(F.inline(F.aggregate("rules", nothing, push)))


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Key, host, path, rule (host and path of the longest that fits, or null) and verdict of each row.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z as a-z; the path is what then follows up to ``?``, ``#`` or the
    end. A null URL or one without ``://`` has neither and fits no rule.
    ``otherwise`` is the verdict where none fits. Of equally long rules, the one
    with the greater key wins. Repeated rows and null keys are judged like any
    others; other columns are ignored.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))

    # Rules hold for subdomains too, so a URL has a key for its host and for each domain above it.
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = rows.withColumn("domain", F.explode(above)).withColumn("at", _sort_key(F.col("domain"), F.col("path"))).drop("domain")
    swept = _open_rules(spark, rules).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))).withColumnRenamed("start", "at")
    events = keys.unionByName(swept, allowMissingColumns=True)
    before = Window.partitionBy("part").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = F.filter(F.last("open", ignorenulls=True).over(before), lambda r: F.startswith(F.col("at"), r["start"]))
    found = events.withColumn("best", F.array_max(fitting)).where("row IS NOT NULL")
    best = found.groupBy("part", "row").agg(F.max(F.struct("best", "id", "host", "path")).alias("r")).select("r.*")
    return best.select(F.col("id").alias(key), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
