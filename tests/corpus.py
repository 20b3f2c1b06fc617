"""A generated corpus of SQL scripts whose catalog facts are known by construction.

Every script k holds five statements: two CREATE TABLE, an aggregate query
with a join, a query over a derived table, and a CREATE TABLE ... AS.
Scripts with k % 5 == 0 are wrapped as RTF; k % 3 == 0 uses a LEFT JOIN;
even k sums Units * NetAmount, odd k sums NetAmount alone.
"""

from __future__ import annotations

import datetime
import re

TEMPLATE = """-- Accounts that buy {name}
CREATE TABLE Accounts_{k} (AccountKey INT PRIMARY KEY, Label VARCHAR({size}), OpenedOn DATE);
-- Sales of {name}; it's one row per line
CREATE TABLE PurchaseLines_{k} (LineKey INT PRIMARY KEY, AccountKey INT, Units INT,
  NetAmount DECIMAL(12, 2), FOREIGN KEY (AccountKey) REFERENCES Accounts_{k}(AccountKey));
-- Turnover by account
SELECT a.Label, {metric} AS Turnover FROM Accounts_{k} a
{join} PurchaseLines_{k} l ON a.AccountKey = l.AccountKey
WHERE a.Label <> 'n/a; closed' GROUP BY a.Label;
-- Mean lines per account
SELECT AVG(LineCount) AS MeanLines FROM (
  SELECT AccountKey, COUNT(LineKey) AS LineCount FROM PurchaseLines_{k} GROUP BY AccountKey
) AS PerAccount;
-- Account digest
CREATE TABLE Digest_{k} AS
SELECT a.AccountKey, CONCAT(a.Label, ', ', a.OpenedOn) AS Caption, SUM(l.Units) AS UnitsBought
FROM PurchaseLines_{k} l JOIN Accounts_{k} a ON l.AccountKey = a.AccountKey
GROUP BY a.AccountKey, Caption;
"""


def metric_of(k: int) -> str:
    return "SUM(l.Units * l.NetAmount)" if k % 2 == 0 else "SUM(l.NetAmount)"


def plain_script(k: int) -> str:
    return TEMPLATE.format(k=k, name=f"widget {k}", size=10 + k % 40, metric=metric_of(k),
                           join="LEFT JOIN" if k % 3 == 0 else "JOIN")


def wrap_rtf(text: str) -> str:
    """Wrap plain text as a minimal RTF document."""
    body = text.replace("\\", "\\\\").replace("{", "\\{").replace("}", "\\}")
    body = re.sub(r"\r?\n", lambda m: "\\" + m.group(0), body)
    return "{\\rtf1\\ansi{\\fonttbl\\f0 Courier;}\n\\f0\\fs20 " + body + "}"


def script_text(k: int) -> str:
    text = plain_script(k)
    return wrap_rtf(text) if k % 5 == 0 else text


def script_path(k: int) -> str:
    return f"corpus/{k % 4}/s{k:06d}.sql"


def corpus_rows(n: int) -> list[tuple]:
    stamp = datetime.datetime(2024, 1, 1)
    return [(script_path(k), script_text(k), stamp) for k in range(1, n + 1)]


SCRIPTS_SCHEMA = "path string, text string, modified_at timestamp_ntz"
