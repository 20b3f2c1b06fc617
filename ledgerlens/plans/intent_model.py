"""Learning a question's intent from its text (Spark ML).

Labels come from human labels: a question's label is its most frequent
intent, and questions whose top intents tie stay unlabelled. Questions whose
id is a multiple of five are held out for testing and never trained on.

Features are word unigrams and bigrams of the lower-cased text, character
trigrams (which catch camel-case names and misspellings), and the search
route the routing rules pick; all are hashed into sparse vectors, weighted
by IDF and fed to a multinomial logistic regression. Training and scoring
are distributed; only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.search import distinct_questions, question_words, route
from ledgerlens.sources.tables import read_table

INTENTS = ["metric", "column", "table_search", "describe", "relationship", "asset", "none"]


def majority_labels(labels: DataFrame) -> DataFrame:
    """(question_id, label): the most frequent intent, when it is unique."""
    counts = labels.groupBy("question_id", "intent").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("question_id").agg(F.max("n").alias("top"))
    leaders = counts.join(best, "question_id").filter(F.col("n") == F.col("top"))
    return (leaders.groupBy("question_id").agg(F.count(F.lit(1)).alias("k"), F.first("intent").alias("label"))
            .filter(F.col("k") == 1).select("question_id", "label"))


def featurize(questions: DataFrame) -> DataFrame:
    """Adds the text features used by the model: route, word and character tokens."""
    text = F.lower(F.coalesce(F.col("question"), F.lit("")))
    chars = F.regexp_replace(text, r"\s+", " ")
    return questions.select(
        "question_id", text.alias("text"),
        F.array(F.concat(F.lit("route="), route(question_words(F.col("question"))))).alias("route_tok"),
        F.regexp_extract_all(chars, F.lit(r"(?=(...))"), 1).alias("trigrams"))


def intent_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^a-z0-9_]+", toLowercase=False)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14)
    tf_bigrams = HashingTF(inputCol="bigrams", outputCol="tf_bigrams", numFeatures=1 << 14)
    tf_chars = HashingTF(inputCol="trigrams", outputCol="tf_chars", numFeatures=1 << 14)
    tf_route = HashingTF(inputCol="route_tok", outputCol="tf_route", numFeatures=64)
    idf_words = IDF(inputCol="tf_words", outputCol="f_words")
    idf_bigrams = IDF(inputCol="tf_bigrams", outputCol="f_bigrams")
    idf_chars = IDF(inputCol="tf_chars", outputCol="f_chars")
    assemble = VectorAssembler(inputCols=["f_words", "f_bigrams", "f_chars", "tf_route"], outputCol="features")
    index = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=40, regParam=0.01,
                            elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[words, bigrams, tf_words, tf_bigrams, tf_chars, tf_route, idf_words, idf_bigrams,
                            idf_chars, assemble, index, lr])


def is_held_out(question_id) -> F.Column:
    return (F.col(question_id) % 5) == 0 if isinstance(question_id, str) else (question_id % 5) == 0


def train_intent_model(questions: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled questions outside the held-out set."""
    q = featurize(distinct_questions(questions))
    labelled = q.join(majority_labels(labels), "question_id")
    train = labelled.filter(~is_held_out("question_id")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return intent_pipeline().fit(train)
    finally:
        train.unpersist()


def predict_intents(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """(question_id, intent) for every distinct question."""
    scored = model.transform(featurize(distinct_questions(questions)))
    labels = model.stages[-2].labels
    decode = IndexToString(inputCol="prediction", outputCol="intent", labels=labels)
    return decode.transform(scored).select("question_id", "intent")


def held_out_accuracy(model: PipelineModel, questions: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: (n_test, accuracy) over held-out labelled questions."""
    pred = predict_intents(model, questions)
    test = majority_labels(labels).filter(is_held_out("question_id"))
    j = test.join(pred, "question_id")
    return j.agg(F.count(F.lit(1)).alias("n_test"),
                 F.avg((F.col("label") == F.col("intent")).cast("double")).alias("accuracy"))


def question_intent_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled questions and predict an intent for every question."""
    questions = read_table(spark, folder, "questions")
    labels = read_table(spark, folder, "question_labels")
    model = train_intent_model(questions, labels)
    return predict_intents(model, questions)
