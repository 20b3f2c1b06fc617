"""Credentials in texts: fixed forms, and strings of high entropy.

A candidate is a long run of key characters. A window slides over it, and the
Shannon entropy of the window is kept up to date from the counts of the
character that enters and the one that leaves. What counts as high depends on
the candidate's class of characters. Forms on an allow-list are left alone,
above all names made of words, such as paths, titles in addresses and camel case.
Dates and plain folders before a candidate are cut off. What is left is tested
as a whole, since keys may hold slashes, and if that fails part by part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import SPAN, spans

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# Letters alone can be a key only if their case changes within.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{20})(?=[A-Za-z+/_=-]*+[0-9]|[A-Za-z+/_=-]*?[a-z][A-Z])[A-Za-z0-9+/_=-]++"
WINDOW = 20
_WHOLE = "_whole_row"
# Least entropy of a window, in bits per character, by the characters of the candidate.
CLASSES = {"^[0-9]+$": 3.1, "^[0-9a-fA-F]+$": 3.3, "^[0-9a-z_-]+$|^[0-9A-Z_-]+$": 3.7, "": 3.9}
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-]?+"
# A piece of a name: a word with a vowel, capitals or a short number. Random letters rarely split into such pieces.
_PIECE = "(?:An|As|At|Be|By|Do|Id|If|In|Is|My|No|Of|On|Or|To|Up)(?![a-z])|[A-Z]?(?=[a-z]{0,12}[aeiouy])[a-z]{2,30}+|[A-Z]{1,8}(?![a-z])|[0-9]{1,4}(?![0-9])"
LEAD = rf"^(?:{_DATE})?+(?:/?(?:(?:[a-z0-9_-]{{1,15}}|(?=[^/]*[a-z]{{3}})(?:{_PIECE}|[_-]){{1,60}}+)/){{2,200}}+)?+"
PART = rf"{_DATE}|[^/]++"
_JOINED = "[A-Z]?[a-z]{1,30}[0-9]{0,4}[a-z]{0,5}|[A-Z]{1,10}[0-9]{0,4}|[0-9]{1,12}[a-z]{0,3}"
# Names made of pieces, short words and numbers joined by marks, UUIDs, words joined by hyphens or underscores, version and build numbers.
ALLOWED = (rf"^(?:{_PIECE}|[/_-]){{1,300}}+$", rf"^[/_-]?(?:{_JOINED})(?:[/_-]{{1,2}}(?:{_JOINED})){{1,100}}+$", r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[A-Za-z]+(?:[_-](?:[A-Za-z]{1,30}|[0-9]{1,4})){2,20}$",
           r"^[0-9_=+/-]+$")


def peak_entropy(value: Column) -> Column:
    """The largest entropy of any window of WINDOW characters, in bits per character."""
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, char: Column) -> Column:
        full = F.length(state["window"]) >= WINDOW
        gone = F.when(full, F.left(state["window"], F.lit(1))).otherwise("")
        kept = F.when(full, F.substring(state["window"], 2, WINDOW)).otherwise(state["window"])
        left = F.when(full, F.length(state["window"]) - F.length(F.replace(state["window"], gone))).otherwise(0)
        came = F.length(kept) - F.length(F.replace(kept, char)) + 1
        total = state["total"] - term(left) + term(left - 1) + term(came) - term(came - 1)
        filled = F.length(kept) + 1 >= WINDOW
        return F.struct(F.concat(kept, char).alias("window"), total.alias("total"),
                        F.when(filled, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    none = F.lit(WINDOW * 10.0)
    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), none.alias("least"))
    lowest = F.aggregate(F.split(value, ""), start, slide, lambda s: s["least"])
    return F.greatest(F.lit(0.0), F.log2(F.lit(float(WINDOW))) - lowest / WINDOW)


def _is_secret(span: Column) -> Column:
    value, limit = span["value"], F.lit(CLASSES[""])
    for pattern, least in reversed([x for x in CLASSES.items() if x[0]]):
        limit = F.when(value.rlike(pattern), least).otherwise(limit)
    allowed = value.rlike("|".join(f"(?:{p})" for p in ALLOWED))
    return (F.length(value) >= WINDOW) & value.rlike("[0-9]|[a-z][A-Z]") & ~allowed & (peak_entropy(value) >= limit)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, one array of spans for each of KINDS, and ``entropy``: other strings that look random.

    Spans of kind assign hold the whole assignment, their value the secret. A
    random string that overlaps another span isn't listed again. Every row
    gives one row, repeated rows and null keys included; null and empty texts
    have no spans. Other columns are ignored.
    """
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    t = F.col("text")
    fixed = rows.select(key, F.filter(spans(t, ASSIGN, group=1), lambda s: F.length(s["value"]) >= 8).alias("assign"),
                        spans(t, ACCESS, where=F.contains(t, F.lit("AKIA"))).alias("access"), spans(t, HEX).alias("hex"), spans(t, CANDIDATE).alias("random"))

    def apart(span: Column) -> Column:
        return ~F.exists(F.concat(*KINDS), lambda s: (s["first"] < span["last"]) & (span["first"] < s["last"]))

    def secrets(span: Column) -> Column:
        def moved(part: Column) -> Column:
            return F.struct((part["first"] + span["first"]).alias("first"), (part["last"] + span["first"]).alias("last"), part["value"].alias("value"), part["before"].alias("before"))

        def secret(s: Column) -> Column:
            return apart(s) & _is_secret(s)

        rest = F.regexp_replace(span["value"], LEAD, "")
        whole = F.struct((span["last"] - F.length(rest)).alias("first"), span["last"].alias("last"), rest.alias("value"), F.lit("").alias("before"))
        return F.when(secret(whole), F.array(whole)).otherwise(F.filter(F.transform(spans(span["value"], PART), moved), secret))

    return fixed.select(key, *KINDS, F.flatten(F.transform("random", secrets)).cast(SPAN).alias("entropy"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``find_secrets`` replaced by ``mask``; overlapping spans become one.

    All rows and columns stay, and texts without secrets stay as they are.
    """
    found = find_secrets(docs.withColumn(_WHOLE, F.struct("*")), _WHOLE, text)
    whole = F.col(_WHOLE)[text]

    def cut(state: Column, span: Column) -> Column:
        apart = span["first"] >= state["at"]
        between = F.when(apart, F.concat(F.substring(whole, state["at"] + 1, span["first"] - state["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state["at"], span["last"]).alias("at"), F.concat(state["out"], between).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(F.array_sort("secrets"), start, cut, lambda s: F.concat(s["out"], F.substring(whole, s["at"] + 1, F.length(whole))))
    changed = F.when(F.size("secrets") > 0, masked).otherwise(whole)
    return found.select(_WHOLE, F.concat(*KINDS, "entropy").alias("secrets")).select(
        *(changed.alias(c) if c == text else F.col(_WHOLE)[c].alias(c) for c in docs.columns))
