"""Jobs that compare model replies with questions: quality by intent, and replies worth using again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.scalar import collapse_space, format_month
from ledgerlens.operators.inference import HEADINGS
from ledgerlens.sources.tables import read_table


def question_answer_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Per intent that people gave to questions: calls, failures and mean quality of the replies.

    A question has the intent that most of its labels name; ties leave it out.
    Quality is the share of the three headings and a bullet that a reply has.
    """
    votes = read_table(spark, folder, "question_labels").groupBy("question_id", "intent").agg(F.count("*").alias("n"))
    most = votes.groupBy("question_id").agg(F.max("n").alias("n"))
    intents = votes.join(most, ["question_id", "n"]).groupBy("question_id").agg(F.count("*").alias("tied"), F.min("intent").alias("intent")).where("tied = 1")
    met = sum(F.contains("reply", F.lit(part)).cast("int") for part in (*HEADINGS, "• "))
    calls = read_table(spark, folder, "model_replies").groupBy("question_id").agg(
        F.count("*").alias("calls"), F.count_if(F.col("reply").isNull()).alias("failed"),
        F.count_if(F.contains(F.lower("reply"), F.lit("not available"))).alias("unavailable"), F.sum(F.coalesce(met, F.lit(0))).alias("met"))

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0))

    return intents.join(calls, "question_id", "left").groupBy("intent").agg(
        F.count("*").alias("n_questions"), F.count_if(F.col("calls") > F.col("failed")).alias("n_answered"),
        total("calls").alias("n_calls"), total("failed").alias("n_failed"), total("unavailable").alias("n_unavailable"),
        (F.sum("met") / (4 * F.sum("calls"))).alias("quality"))


QUESTION_ANSWER_FEEDBACK_SQL = """
WITH votes AS (SELECT question_id, intent, COUNT(*) AS n FROM question_labels GROUP BY ALL),
     intents AS (SELECT question_id, MIN(intent) AS intent FROM votes v
                 WHERE n = (SELECT MAX(n) FROM votes w WHERE w.question_id = v.question_id)
                 GROUP BY question_id HAVING COUNT(*) = 1),
     calls AS (SELECT question_id, reply, reply_id,
                      (COALESCE(contains(reply, '<strong>Direct Answer:</strong>'), false)::INT
                       + COALESCE(contains(reply, '<strong>Supporting Details:</strong>'), false)::INT
                       + COALESCE(contains(reply, '<strong>Additional Context:</strong>'), false)::INT
                       + COALESCE(contains(reply, '• '), false)::INT) / 4.0 AS score
               FROM model_replies)
SELECT intent, COUNT(DISTINCT i.question_id), COUNT(DISTINCT i.question_id) FILTER (WHERE reply IS NOT NULL),
       COUNT(reply_id), COUNT(reply_id) FILTER (WHERE reply IS NULL),
       COUNT(reply_id) FILTER (WHERE lower(reply) LIKE '%not available%'), AVG(score)::DOUBLE
FROM intents i LEFT JOIN calls c USING (question_id) GROUP BY intent
"""


def reply_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """For each question the latest earlier reply to the same text, null if there is none.

    Texts are equal after lower-casing and collapsing white space. A text that
    is asked very often is split by day: each day knows the last reply of the
    days before it, so no task has to sort all questions with one text.
    """
    text = collapse_space(F.lower("question"))
    questions = read_table(spark, folder, "questions").select("question_id", text.alias("text"), F.col("asked_at").alias("at")).dropDuplicates(["question_id"])
    replies = read_table(spark, folder, "model_replies").where("reply IS NOT NULL").select("question_id", F.struct("created_at", "reply_id").alias("reply"))
    replies = replies.join(questions.select("question_id", "text"), "question_id").select(
        F.lit(None).cast("bigint").alias("question_id"), "text", F.col("reply.created_at").alias("at"), "reply")
    events = questions.withColumn("reply", F.lit(None).cast(replies.schema["reply"].dataType)).unionByName(replies).withColumn("day", F.to_date("at"))
    days = events.groupBy("text", "day").agg(F.max("reply").alias("last"))
    before = Window.partitionBy("text").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("text", "day", F.max("last").over(before).alias("earlier"))
    # Questions come before replies of the same moment, which aren't earlier.
    so_far = Window.partitionBy("text", "day").orderBy("at", F.col("reply").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("today", F.max("reply").over(so_far)).where("question_id IS NOT NULL").join(days, ["text", "day"])
    return found.select("question_id", F.coalesce("today", "earlier")["reply_id"].alias("reusable_reply_id"))


REPLY_REUSE_SQL = r"""
WITH q AS (SELECT question_id, MIN(asked_at) AS asked_at,
                  MIN(trim(regexp_replace(lower(question), '\s+', ' ', 'g'))) AS text FROM questions GROUP BY question_id),
     r AS (SELECT text, created_at, MAX(reply_id) AS reply_id FROM model_replies JOIN q USING (question_id)
           WHERE reply IS NOT NULL GROUP BY ALL)
SELECT question_id, (SELECT arg_max(reply_id, created_at) FROM r WHERE r.text = q.text AND r.created_at < q.asked_at) FROM q
"""


def reply_cost_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Model calls, failures and reusable replies per user and month of asking, to see who would gain from stored replies.

    ``n_avoidable_calls`` counts all calls for questions that an earlier reply to
    the same text could have answered. Calls are summed per question first, so
    that the join holds one row for each.
    """
    questions = read_table(spark, folder, "questions").select("question_id", "asked_by", format_month("asked_at").alias("month")).dropDuplicates(["question_id"])
    calls = read_table(spark, folder, "model_replies").groupBy("question_id").agg(F.count("*").alias("calls"), F.count_if(F.col("reply").isNull()).alias("failed"))
    rows = questions.join(calls, "question_id", "left").join(reply_reuse(spark, folder), "question_id", "left")
    reusable = F.col("reusable_reply_id").isNotNull()
    return rows.groupBy("asked_by", "month").agg(
        F.count("*").alias("n_questions"), F.coalesce(F.sum("calls"), F.lit(0)).alias("n_calls"), F.coalesce(F.sum("failed"), F.lit(0)).alias("n_failed"),
        F.count_if(reusable).alias("n_reusable"), F.coalesce(F.sum(F.when(reusable, F.col("calls"))), F.lit(0)).alias("n_avoidable_calls"))


REPLY_COST_BY_USER_SQL = f"""
WITH reuse(question_id, reply_id) AS ({REPLY_REUSE_SQL}),
     asked AS (SELECT question_id, MIN(asked_by) AS asked_by, MIN(strftime(asked_at, '%Y-%m')) AS month FROM questions GROUP BY question_id),
     calls AS (SELECT question_id, COUNT(*) AS calls, COUNT(*) - COUNT(reply) AS failed FROM model_replies GROUP BY question_id)
SELECT asked_by, month, COUNT(*) AS n_questions, COALESCE(SUM(calls), 0)::BIGINT AS n_calls, COALESCE(SUM(failed), 0)::BIGINT AS n_failed,
       COUNT(reply_id) AS n_reusable, COALESCE(SUM(calls) FILTER (WHERE reply_id IS NOT NULL), 0)::BIGINT AS n_avoidable_calls
FROM asked LEFT JOIN calls USING (question_id) LEFT JOIN reuse USING (question_id) GROUP BY asked_by, month
"""
