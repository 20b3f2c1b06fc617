"""The clauses of a SQL statement, found in one pass that follows its parentheses.

Regular expressions can't follow parentheses of any depth, and no built-in
function numbers the marks of a text in linear time. So this one step reads
statements in Python, by Arrow batches. It returns the pieces between commas and
keywords; what they mean is worked out with column expressions. A long list of
values has many small pieces, which take far more memory as Python objects than
in Arrow's columns, so they are moved there after every few statements.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings and quoted names (passed over), parentheses, commas, and words that begin a clause.
_MARK = re.compile(r"""'[^']*'|"[^"]*"|`[^`]*`|[(),]|(?<![\w.])(?:select(?:\s+(?:distinct|all)\b)?|from|where|having|limit|on|using|values|union|intersect|except"""
                   r"""|(?:group|order)\s+by|(?:(?:natural|inner|cross|left|right|full|outer)\s+)*join)(?!\w)""", re.IGNORECASE)
_TABLES = {"from", "join", "left join", "right join", "full join", "on", "using"}
_AFTER_SELECT = _TABLES | {"select", "where", "group by", "having", "order by", "limit", "union", "intersect", "except"}
_KEPT = _TABLES - {"using"} | {"select", "group by", "list", "row"}

PIECES = "array<struct<query:int,place:int,clause:string,text:string>>"
_ARROW_PIECES = pa.list_(pa.struct([("query", pa.int32()), ("place", pa.int32()), ("clause", pa.string()), ("text", pa.string())]))
PART = 1 << 20  # bytes of text whose pieces are Python objects at the same time, if no statement is longer


def _clause_after(clause: str, word: str) -> str | None:
    """The clause that ``word`` begins within ``clause``; None if it is no keyword there."""
    words = word.split()
    if words[0] == "select":
        return "select"
    if words[-1] == "join":
        side = next((w for w in words if w in ("left", "right", "full")), "")
        return f"{side} join".strip() if clause in _TABLES else None
    if word == "values":
        return "values" if clause in ("", "listed") else None
    if word == "on" and clause == "values":
        return "listed"
    allowed = {"from": {"select"}, "on": _TABLES, "using": _TABLES}.get(word, _AFTER_SELECT)
    return " ".join(words) if clause in allowed else None


def split_clauses(text: str | None) -> list[tuple[int, int, str, str]]:
    """The pieces (query, place, clause, text) of a statement without comments, in the order of their ends.

    ``clause`` is 'select' for items of a select list, 'from' or a join for tables
    with their aliases, 'on' for join conditions and 'group by' for grouping items,
    in queries at any depth. ``query`` numbers the SELECT that owns the clause.
    'list' stands for items of the first parentheses outside a query, as in CREATE
    TABLE, and 'row' for the values of row ``query`` after VALUES. ``place`` is the
    number of such an item from 1; for joins and their conditions, it is where the
    word JOIN stands.
    """
    text, pieces, outside = text or "", [], []
    query = queries = rows = start = place = 0
    clause = ""

    def close(end: int) -> None:
        piece = text[start:end].strip(" \t\n\r\f\v")
        if clause in _KEPT and (piece or clause == "row"):
            pieces.append((query, place, clause, piece))

    for mark in _MARK.finditer(text):
        word = mark[0].lower()
        if word[0] in "'\"`":
            continue
        if word == "(":
            outside.append((query, clause, start, place))
            clause, start = {"": "list", "values": "row"}.get(clause, "from" if clause in _TABLES - {"on", "using"} else "expression"), mark.end()
            place = 1
            if clause == "row":
                rows += 1
                query = rows
        elif word == ")":
            if outside:
                close(mark.start())
                query, clause, start, place = outside.pop()
                clause = clause or "listed"
        elif word == ",":
            close(mark.start())
            start, clause, place = mark.end(), "from" if clause in _TABLES else clause, place + 1
        elif following := _clause_after(clause, word):
            close(mark.start())
            clause, start = following, mark.end()
            if clause == "select":
                queries += 1
                query = queries
            elif clause.endswith("join"):
                place = mark.start()
    close(len(text))
    unfinished = {(query, clause), *((number, kind) for number, kind, _, _ in outside)} if outside else ()
    return [piece for piece in pieces if piece[2] not in ("list", "row") or (piece[0], piece[2]) not in unfinished]


def split_batch(texts: pa.Array) -> pa.Array:
    """``split_clauses`` of each text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(ends // PART)) + 1).tolist(), len(texts)]
    return pa.concat_arrays([pa.array([split_clauses(text) for text in texts[a:b].to_pylist()], _ARROW_PIECES) for a, b in zip(starts, starts[1:])])


def clauses(text: Column) -> Column:
    """``split_clauses`` of each text, as an array of PIECES.

    Exploding the pieces makes Spark filter out empty arrays first. It would read each
    text twice for that, in two Python workers a task, if the function counted as
    deterministic.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return F.arrow_udf(split_batch, PIECES).asNondeterministic()(text)
