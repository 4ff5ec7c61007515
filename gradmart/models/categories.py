"""Predict an advert's job category from its title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.analytics.adverts import get_latest_adverts
from gradmart.functions.text import words
from gradmart.models.holdout import TEST, TRAIN, Predictions, advert_split, in_split
from gradmart.operators.joins import Lookup
from gradmart.operators.ridge import exact_sum
from gradmart.schemas import UNKNOWN_LABEL
from gradmart.session import checkpoint


def classify_job_category(postings: DataFrame, smoothing: float = 0.05) -> Predictions:
    """Return each advert's ``category`` and ``predicted_category``, using naive Bayes on the words in its title.

    The model is a table of word-category co-occurrence counts with additive ``smoothing``. Only categories that share a
    word with the title are candidates; if there are none, the majority class is predicted. The report compares test
    accuracy with a majority-class baseline.
    """
    split = advert_split(F.col("category") != UNKNOWN_LABEL).alias("split")
    clean_title = F.array_join(
        F.array_distinct(words(F.coalesce("title", F.lit("")))), " "
    ).alias("wording")
    adverts = checkpoint(
        get_latest_adverts(postings, "title", "category").select(
            "job_id", "category", split, clean_title
        )
    )

    train = adverts.filter(in_split(TRAIN))
    word_count = F.sum(F.regexp_count("wording", F.lit("[^ ]+"))).alias("words")
    class_counts = Lookup(
        train.groupBy("category").agg(F.count("*").alias("adverts"), word_count),
        ["category"],
    )
    majority_row = class_counts.table.orderBy(F.desc("adverts"), "category").first()
    majority_class = F.lit(majority_row and majority_row["category"]).cast("string")

    prediction_lookup = Lookup(
        _predict_categories(
            adverts.select("wording").distinct(), train, class_counts, smoothing
        ),
        ["wording"],
    )
    predicted = F.coalesce("predicted_category", majority_class).alias(
        "predicted_category"
    )
    predictions = checkpoint(
        prediction_lookup.attach(adverts, ["job_id"]).select(
            "job_id", "category", "split", predicted
        )
    )
    report = (
        predictions.filter(in_split(TEST))
        .withColumn("commonest", majority_class)
        .selectExpr(
            "'accuracy' AS metric",
            "count(*) AS test_rows",
            "avg(double(category = predicted_category)) AS model_score",
            "avg(double(category = commonest)) AS baseline_score",
        )
    )
    return Predictions(predictions, report)


def _predict_categories(
    titles: DataFrame, train: DataFrame, class_counts: Lookup, smoothing: float
) -> DataFrame:
    """Return the ``predicted_category`` for each ``wording`` with an in-vocabulary word, breaking ties by name."""
    word = F.explode(F.array_remove(F.split("wording", " "), "")).alias("word")
    word_counts = train.select("category", word).groupBy("word", "category").count()
    lifts = F.collect_list(
        F.struct("category", F.log1p(F.col("count") / smoothing).alias("lift"))
    ).alias("lifts")
    model = Lookup(word_counts.groupBy("word").agg(lifts), ["word"])

    known_words = model.attach(titles.select("wording", word), ["wording"], "inner")
    known_words = known_words.withColumn(
        "known_words", F.count("*").over(Window.partitionBy("wording"))
    )
    by_category = known_words.select("*", F.inline("lifts")).groupBy(
        "wording", "known_words", "category"
    )
    candidates = class_counts.attach(
        by_category.agg(exact_sum(F.col("lift")).alias("lift")), ["wording"]
    )
    unseen_log_prob = F.log(
        smoothing / (F.col("words") + smoothing * max(model.table.count(), 1))
    )
    score = F.log("adverts") + F.col("known_words") * unseen_log_prob + F.col("lift")
    best_category = F.min(F.struct(-score, "category"))["category"]
    return candidates.groupBy("wording").agg(best_category.alias("predicted_category"))
