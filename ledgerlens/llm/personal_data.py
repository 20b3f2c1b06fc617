"""Personal identifiers in texts: fixed forms, and others that their contexts give away.

E-mail and IP addresses, card and phone numbers of fixed forms are the seeds.
The words before them are candidate patterns. Patterns and the identifiers
that follow them make a graph: a pattern is as good as the identifiers that it
precedes, an identifier as the patterns before it. After a few rounds, patterns
that nearly always announce one kind also mark the unseen identifiers after
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import SPAN, WHITE, spans
from ledgerlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SCORE = 0.75   # of a pattern that marks new identifiers
LEAST_VALUES = 6     # different identifiers that it must precede
CONTEXT = 40         # characters that hold the last words before an identifier

# Single separators inside an address or number become one mark, so that each is a plain run of characters.
_LOCAL = r"A-Za-z0-9._%+\x01-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++\x01[A-Za-z0-9\x01-]++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9\x01])[0-9][0-9\x01]{12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = rf"(?<![^{WHITE}])[^0-9{WHITE}]*+[0-9][^{WHITE}]*+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def seed_spans(text: Column) -> dict[str, Column]:
    """The identifiers of fixed form, by kind. Matches that fail a check are dropped whole."""
    plain, has_digit = F.translate(text, "\x01", "\x02"), text.rlike("[0-9]")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", "\x01")
    joined = F.regexp_replace(plain, r"(?<=[0-9])[\x20-](?=[0-9])", "\x01")
    long_number = text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")

    def sized(low: int, high: int):
        return lambda s: F.length(_digits(s["value"])).between(low, high)

    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return {
        "email": spans(dotted, EMAIL, where=F.contains(text, F.lit("@"))),
        "ip": F.filter(spans(text, IP, where=has_digit), lambda s: s["value"].rlike(rf"^(?:{byte}\.){{3}}{byte}$")),
        "card": F.filter(F.filter(spans(joined, CARD, where=has_digit & long_number), sized(13, 19)), lambda s: _passes_luhn(_digits(s["value"]))),
        "phone": F.filter(spans(text, PHONE, where=F.contains(text, F.lit("+"))), sized(9, 15)),
    }


def _learned_patterns(seen: DataFrame) -> DataFrame:
    """Patterns with one kind that they announce, from occurrences (pattern, value, kind or null)."""
    links = stored(seen.groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("kind").alias("kind")), "pattern_links")
    seeds = links.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("trust")).distinct()
    trusted = seeds
    for _ in range(ROUNDS):
        totals = links.groupBy("pattern").agg(F.count("*").alias("values"))
        scores = (links.drop("kind").join(trusted, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("sum"), F.count("*").alias("known"))
                  .join(totals, "pattern").select("pattern", "kind", "known", (F.col("sum") / (F.col("values") + 1)).alias("score")))
        scores = stored(scores, "pattern_scores")
        guesses = links.where("kind IS NULL").select("pattern", "value").join(scores, "pattern").groupBy("value", "kind").agg(F.avg("score").alias("trust"))
        trusted = seeds.union(guesses.join(seeds, "value", "left_anti"))
    best = scores.where((F.col("score") >= LEAST_SCORE) & (F.col("known") >= LEAST_VALUES))
    return best.groupBy("pattern").agg(F.max_by("kind", "score").alias("kind"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, one array of spans for each of KINDS, and ``context``: further identifiers, found by their contexts.

    An identifier is a word with a digit; its pattern is the two words before
    it. Every row gives one row, repeated rows and null keys included; null and
    empty texts have no spans. Other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    fixed = docs.select(F.col(key).alias("id"), whole.alias("text")).select("id", "text", *(c.alias(k) for k, c in seed_spans(F.col("text")).items()))
    words = spans(F.col("text"), IDENTIFIER, where=F.col("text").rlike("[0-9]"), context=CONTEXT)
    found = stored(fixed.select(F.monotonically_increasing_id().alias("row"), "id", *KINDS, words.alias("words")), "personal_data")

    def hit(kind: str) -> Column:
        span = F.get(F.filter(kind, lambda s: (s["first"] < F.col("w.last")) & (F.col("w.first") < s["last"])), F.lit(0))
        return F.when(span.isNotNull(), F.struct(F.lit(kind).alias("kind"), span["value"].alias("value"), (F.col("w.first") <= span["first"]).alias("begins")))

    # Of the words of a seed only the first counts, and it stands for the whole seed.
    pattern = F.lower(F.regexp_extract("w.before", rf"([^{WHITE}]+[{WHITE}]+[^{WHITE}]+)[{WHITE}]+$", 1))
    seen = (found.where(F.size("words") > 0).select("row", *KINDS, F.explode("words").alias("w"))
            .select("row", "w.first", "w.last", "w.value", pattern.alias("pattern"), F.coalesce(*map(hit, KINDS)).alias("seed"))
            .where("pattern <> '' AND (seed IS NULL OR seed.begins)")
            .select("row", "first", "last", "pattern", F.coalesce("seed.value", "value").alias("value"), F.col("seed.kind").alias("kind")))
    new = (seen.where("kind IS NULL").join(_learned_patterns(seen).select("pattern"), "pattern").groupBy("row")
           .agg(F.array_sort(F.collect_list(F.struct("first", "last", "value", F.lit("").alias("before")))).alias("context")))
    return found.join(new, "row", "left").select(F.col("id").alias(key), *KINDS, F.coalesce("context", F.array().cast(SPAN)).alias("context"))
