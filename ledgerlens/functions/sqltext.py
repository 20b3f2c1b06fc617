"""Regular expressions and column helpers for reading SQL text.

Everything here runs inside Spark's JVM regex engine (``rlike``,
``regexp_extract_all``, ``regexp_replace``), row by row and without a
shuffle. The patterns recognise comments and quoted strings, so that
splitting isn't fooled by a semicolon in a string. Clauses within nested
parentheses are told apart by :mod:`ledgerlens.functions.clauses`; the patterns
here then read their short pieces.

Patterns use possessive quantifiers (``*+``, ``++``) wherever no
backtracking is needed, which keeps Java's regex engine from recursing per
character on very long statements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- RTF wrapper

BOM = "\ufeff"

# One pass over an RTF document. Alternatives, tried left to right at each
# position: an escaped backslash or brace (kept, group 1); a backslash before
# a line end (a line feed, group 2); a font, colour or '\*' destination group,
# with up to three levels of nested groups (dropped); any other control word
# with its optional number and one space (dropped); braces and raw line ends
# (dropped). Every other character is kept.
_RTF_ESC = r"\\[\s\S]"
_RTF_G1 = r"\{(?:[^{}\\]++|" + _RTF_ESC + r")*+\}"
_RTF_G2 = r"\{(?:[^{}\\]++|" + _RTF_ESC + "|" + _RTF_G1 + r")*+\}"
RTF_TOKEN = (
    r"\\([\\{}])"
    r"|\\\r?(\n)"
    r"|\{\\(?:fonttbl|colortbl|\*)(?:[^{}\\]++|" + _RTF_ESC + "|" + _RTF_G2 + r")*+\}"
    r"|\\[A-Za-z]++(?:-?[0-9]++)? ?"
    r"|[{}\r\n]"
)

# ---------------------------------------------------------------- statements

# One statement: runs of ordinary characters, '--' comments, block comments
# and quoted strings (a doubled quote inside a string is two adjacent
# strings), up to an unquoted, uncommented semicolon.
STATEMENT = r"(?:[^;'/\-]++|--[^\n]*+|/\*[\s\S]*?\*/|'[^']*+'|[/\-'])++"

# White space and comments before a statement's first real text.
LEADING_COMMENTS = r"^(?:\s++|--[^\n]*+|/\*[\s\S]*?\*/)*+"

# Strings and comments, for masking: group 1 keeps a string's opening quote.
STRING_OR_COMMENT = r"(')(?:[^']|'')*+'|--[^\n]*+|/\*[\s\S]*?\*/"

# ---------------------------------------------------------------- statement kinds

KIND_PATTERNS = [
    ("create_database", r"(?i)^create\s+database\b"),
    ("use", r"(?i)^use\b"),
    ("create_table_as", r"(?i)^create\s+table\s+(?:if\s+not\s+exists\s+)?[^\s(]+\s+as\b"),
    ("create_table", r"(?i)^create\s+table\b"),
    ("insert", r"(?i)^insert\b"),
    ("select", r"(?i)^select\b"),
]

USE_NAME = r"(?i)^use\s+[`\"\[]?([^\s`\"\];]+)"
DATABASE_NAME = r"(?i)^create\s+database\s+(?:if\s+not\s+exists\s+)?[`\"\[]?([^\s`\"\];]+)"
TABLE_NAME = r"(?i)^create\s+table\s+(?:if\s+not\s+exists\s+)?([^\s(;]+)"

# ---------------------------------------------------------------- create table

CONSTRAINT_ITEM = r"(?i)^(?:primary\s+key|foreign\s+key|constraint|unique|key|index|check)\b"
COLUMN_NAME = r"^([^\s(]+)"
COLUMN_TYPE = r"^[^\s(]+\s+([A-Za-z_]\w*+(?:\s*\([^)]*\))?)"
INLINE_PRIMARY_KEY = r"(?i)\bprimary\s+key\b"
PRIMARY_KEY_CONSTRAINT = r"(?i)^(?:constraint\s+\S+\s+)?primary\s+key\s*\(([^)]*)\)"
FOREIGN_KEY_CONSTRAINT = (r"(?i)^(?:constraint\s+\S+\s+)?foreign\s+key\s*\(\s*([^)]*?)\s*\)\s*"
                          r"references\s+([^\s(]+)\s*\(\s*([^)]*?)\s*\)")
INLINE_REFERENCE = r"(?i)\breferences\s+([^\s(]+)\s*\(\s*([^)]*?)\s*\)"

# ---------------------------------------------------------------- queries

_NAME = r"(?:`[^`]*+`|\"[^\"]*+\"|\[[^\]]*+\]|[^\s,();`\"\[\]])++"  # plain or quoted, with dots

# A select-list item 'expression AS alias': expression and alias.
ITEM_ALIAS = r"(?is)^(.*\W)as\s+(" + _NAME + r"|'[^']*+')$"
AFTER_LAST_DOT = r"([^.]*)$"
AGGREGATE_CALL = r"(?i)(?:sum|count|avg|min|max|group_concat)\("

# Names after FROM or JOIN (derived tables in parentheses give none).
SOURCE_TABLE = r"(?i)\b(?:from|join)\s+([^\s,;()]+)"

# A table of a FROM clause with its alias, and the alias of a derived table.
TABLE_REFERENCE = r"(?is)^(" + _NAME + r")(?:\s+(?:as\s+)?(" + _NAME + r"))?"
DERIVED_ALIAS = r"(?is)^\(.*\)\s*(?:as\s+)?(" + _NAME + ")$"
EQUALITY = r"([\w.$`\"\[\]]+)\s*=\s*([\w.$`\"\[\]]+)"
QUALIFIED = r"^([\w$`\"\[\].]+)\.([\w$`\"\[\]]+)$"

QUOTES = r"[`\"\[\]]"


def unquote(c: Column) -> Column:
    """Remove backticks, double quotes and brackets from a name."""
    return F.regexp_replace(c, QUOTES, "")


def trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    return trim_ws(F.regexp_replace(c, r"\s+", " "))


def blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def mask_strings_and_comments(c: Column) -> Column:
    """Replace each string literal by '' and each comment by a space."""
    return F.regexp_replace(c, STRING_OR_COMMENT, "$1$1 ")


def without_comments(c: Column) -> Column:
    """Remove comments; string literals stay as they are."""
    return F.regexp_replace(c, r"('[^']*+')|--[^\n]*+|/\*[\s\S]*?\*/", "$1")


def statement_kind(body: Column) -> Column:
    expr = F.lit("other")
    for kind, pattern in reversed(KIND_PATTERNS):
        expr = F.when(body.rlike(pattern), F.lit(kind)).otherwise(expr)
    return expr
