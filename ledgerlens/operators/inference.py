"""Prompt building and batch completion against a chat-completion service.

Prompts are assembled with column expressions. Completion runs in
``mapInPandas``: each task builds one client from a caller-supplied factory
and sends its partition's prompts one by one, so the number of concurrent
calls equals the number of running tasks and a failing call only fills the
``error`` column of its row.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import cut_lineage

# What every prompt asks of the model, sent as its system message.
SYSTEM_RULES = """You explain a data warehouse to the people who query it. Your only source is the SQL script in the message.

Describe a table by its name, what it is for and its key columns, and say whether the script declares it or derives it from others. Explain how tables relate by quoting the join condition or foreign key exactly as written. If one metric has several formulas, list each with the statement it comes from.

Never add facts from outside the script. If it doesn't settle the question, say that the SQL lacks the answer.

Write short bullet points, and call each thing by the one name the script gives it."""

ANSWER_LAYOUT = """Reply under three headings:
<strong>Direct Answer:</strong> what was asked, in one or two bullets
<strong>Supporting Details:</strong> the statements that prove it
<strong>Additional Context:</strong> related tables or metrics, if any"""

PROMPT_SCHEMA = "question_id bigint, messages array<struct<role:string,content:string>>"
COMPLETION_SCHEMA = "question_id {}, reply string, error string"


def user_message(question: Column, sql_text: Column) -> Column:
    return F.concat(F.lit("Question: "), question, F.lit("\n\nSQL code:\n"), sql_text, F.lit("\n\n"),
                    F.lit(ANSWER_LAYOUT))


def complete_prompts(prompts: DataFrame, client_factory: Callable[[], object], max_tokens: int = 2000,
                     temperature: float = 0.3, id_type: str = "bigint") -> DataFrame:
    """(question_id, reply, error): one completion per prompt, made anew whenever the result is read.

    ``client_factory`` returns an object with ``complete(messages, max_tokens,
    temperature) -> str``; it is called once per task on the executors.
    This module is shipped to the workers by value, so the built-in clients
    work even where the package is not installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            replies, errors = [], []
            for messages in pdf["messages"]:
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                try:
                    replies.append(client.complete(msgs, max_tokens=max_tokens, temperature=temperature))
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"question_id": pdf["question_id"], "reply": replies, "error": errors})

    return prompts.mapInPandas(run, COMPLETION_SCHEMA.format(id_type))


CALLS_PER_BATCH = 10_000


def complete_once(prompts: DataFrame, client_factory: Callable[[], object], store: str, max_tokens: int = 2000, temperature: float = 0.3) -> DataFrame:
    """(question_id, reply, error) for every prompt, calling the model only where ``store`` has no reply.

    ``store`` is a folder that keeps replies by prompt, length and temperature.
    Equal prompts share one call. Calls are made in batches of about
    CALLS_PER_BATCH, and each batch is kept when it ends. So a run that broke off
    loses one batch at most, and a later run repeats only failed and missing calls.
    Reading the result calls nothing.
    """
    spark = prompts.sparkSession
    schema = "prompt_id string, reply string, error string, batch int"
    spark.createDataFrame([], schema).write.mode("append").parquet(store)
    keyed = cut_lineage(prompts.withColumn("prompt_id", F.sha2(F.to_json(F.struct("messages", F.lit(max_tokens), F.lit(temperature))), 256)), "prompts")

    def replies() -> DataFrame:
        return spark.read.schema(schema).parquet(store)

    answered = replies().where("reply IS NOT NULL").select("prompt_id")
    missing = cut_lineage(keyed.select("prompt_id", "messages").dropDuplicates(["prompt_id"]).join(answered, "prompt_id", "left_anti"), "missing_replies")
    last = replies().agg(F.max("batch")).first()[0] or 0
    parts = -(-missing.count() // CALLS_PER_BATCH)
    for part in range(parts):
        own = missing.where(F.pmod(F.xxhash64("prompt_id"), F.lit(parts)) == part)
        found = complete_prompts(own.select(F.col("prompt_id").alias("question_id"), "messages"), client_factory, max_tokens, temperature, "string")
        found.select(F.col("question_id").alias("prompt_id"), "reply", "error", F.lit(last + part + 1).alias("batch")).write.mode("append").parquet(store)
    best = replies().groupBy("prompt_id").agg(F.max_by(F.struct("reply", "error"), F.struct(F.col("reply").isNotNull(), "batch")).alias("kept"))
    return keyed.select("question_id", "prompt_id").join(best, "prompt_id").select("question_id", "kept.reply", "kept.error")


class DigestClient:
    """An offline client for dry runs: replies with the MD5 of the user message.

    It lets a pipeline be run end to end (partitioning, error handling,
    output tables) without a model service; the reply is deterministic.
    """

    def complete(self, messages: list[dict], max_tokens: int = 2000, temperature: float = 0.3) -> str:
        user = next(m["content"] for m in messages if m["role"] == "user")
        return hashlib.md5(user.encode("utf-8")).hexdigest()


# Section headings of a reply.
HEADINGS = ["<strong>Direct Answer:</strong>", "<strong>Supporting Details:</strong>",
            "<strong>Additional Context:</strong>"]
_SPACE_CHARS = " \t\r\n"


def reply_section(reply: Column, heading: str) -> Column:
    """Text after the first occurrence of ``heading`` up to the nearest later heading, trimmed."""
    start = F.locate(heading, reply)
    after = F.substring(reply, start + F.lit(len(heading)), F.lit(2**31 - 1))
    ends = [F.locate(h, after) for h in HEADINGS]
    cut = F.least(*[F.when(e > 0, e) for e in ends])
    body = F.when(cut.isNull(), after).otherwise(F.substring(after, F.lit(1), cut - F.lit(1)))
    trimmed = F.regexp_replace(body, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.when(start > 0, trimmed)
