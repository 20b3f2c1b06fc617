"""Quality rules for documents, with lines that many documents of a host share.

Lines are normalised and hashed, and for each host the documents that hold a
line are counted. Lines beyond the limit are boilerplate: they are removed, and
a document that loses nearly all its words that way is rejected.
Exact copies of a document count as one, so that a text isn't taken for
boilerplate because it was copied. Documents that differ anywhere count each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import WHITE
from ledgerlens.llm.storage import stored

SYMBOLS = "[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 50     # percent of words in three-word windows that occur again
SHARED_BY = 100        # documents of a host that may hold a line
LEAST_LEFT = 10        # percent of words that must stay without shared lines


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the array."""
    def count(windows: Column) -> Column:
        # Windows are sorted together with their places: hash bits above, place bits below.
        bits = F.greatest(F.lit(20), F.ceil(F.log2(F.size(windows) + 1.0)).cast("int"))

        def place(v: Column) -> Column:
            return (v.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)).cast("int")

        def places(ordered: Column) -> Column:
            def same(v: Column, other: Column) -> Column:
                return F.coalesce(F.get(windows, place(v)) == F.get(windows, place(other)), F.lit(False))

            def again(v: Column, i: Column) -> Column:
                return same(v, F.get(ordered, i + 1)) | same(v, F.get(ordered, i - 1))
            return F.sort_array(F.transform(F.filter(ordered, again), place))

        def covered(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        keys = F.transform(windows, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(_let(F.sort_array(keys), places), covered))

    def windows(w: Column) -> Column:
        first = F.slice(w, F.lit(1), F.greatest(F.lit(0), F.size(w) - 2))
        return F.transform(first, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return _let(_let(words, windows), count)


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: key, counts, base_failed, kept, and the text without shared lines.

    n_words and word_chars count words and their characters, n_symbols
    characters of SYMBOLS, n_dup_lines lines with a word that equal an earlier
    one, n_repeat_words what ``repeated_words`` counts, n_shared_words words in
    lines that too many documents of the host share. base_failed: too few or
    too repetitive words. kept: not so, and enough words stay without shared
    lines. Null texts count as empty, a null host is a host of its own. Repeated
    rows and null keys are judged like any others. Other columns are ignored.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), F.col(host).alias("host"), F.col(text).alias("given"), content.alias("text"), F.xxhash64(F.col(host).isNull(), host, content).alias("document"))
    normal = F.regexp_replace(F.lower(F.trim("line")), "[0-9]+", "0")
    placed = stored(rows.select("document", "host", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(rf"[^{WHITE}]"))
                    .select("document", "place", F.xxhash64("host", normal).alias("line")), "document_lines")
    shared = placed.select("line", "document").distinct().groupBy("line").count().where(F.col("count") > SHARED_BY).select("line")
    lost = placed.join(shared, "line").groupBy("document").agg(F.collect_set("place").alias("places"))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(rf"[^{WHITE}]"))
    counted = rows.withColumns({"lines": lines, "words": _words(F.col("text"))}).select(
        "document", "id", "given", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))

    def others(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places")
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = 100 * (F.col("n_words") - F.col("n_shared_words")) >= LEAST_LEFT * F.col("n_words")
    cut = F.when(F.col("places").isNotNull(), _let(F.split("given", "\n"), others)).otherwise(F.col("given"))
    n_shared = F.when(F.col("places").isNotNull(), F.col("n_words") - F.size(_words(F.col("left")))).otherwise(0)
    return (counted.join(lost, "document", "left").withColumn("left", cut).withColumn("n_shared_words", n_shared.cast("long"))
            .select(F.col("id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shared_words",
                    failed.alias("base_failed"), (~failed & left).alias("kept"), F.col("left").alias(text)))
