"""Predict a product's category from its name, description and price with naive Bayes.

The model is a DataFrame with one row per observed (word, category) pair, so the vocabulary size is
not capped. Products are scored by joining their tokens to it.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom import defaults
from orderloom.functions.dates import stamp
from orderloom.operators.joins import materialize_lookup
from orderloom.schema import PRODUCT
from orderloom.session import checkpoint_frame, repartition_small_scan
from orderloom.sources.warehouse import read_entity

# Additive smoothing: the pseudocount added to every (word, category) pair.
SMOOTHING = 0.2
# Sentinel token added to every product, so that its counts give the class priors.
PRIOR_TOKEN = ""
# Logs are summed as fixed-point multiples of this, so identical products get identical scores.
LOG_UNIT = 1e-9


def _explode_tokens() -> Column:
    """Explode the distinct words of the name and description, plus price band and prior tokens."""
    text = F.lower(F.concat_ws(" ", "product_name", "product_description"))
    price_band = F.concat_ws("", F.lit("price "), F.floor(F.log2("product_price")))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.explode(
        F.array_union(words, F.array(price_band, F.lit(PRIOR_TOKEN)))
    ).alias("word")


def _fit_naive_bayes(counts: DataFrame, vocab_size: int) -> DataFrame:
    """Compute the log-probability ``gain`` that each ``word`` contributes to each ``category``.

    The gain is relative to ``unseen``, the category's log probability for a zero-count word, which
    is added once per in-vocabulary word of a product. ``known`` is true in one row per word, so
    that those words can be counted.
    """
    is_word = F.col("word") != PRIOR_TOKEN
    word_count = F.zeroifnull(F.sum(F.when(is_word, F.col("count"))))
    unseen = F.ln(SMOOTHING / (word_count + SMOOTHING * vocab_size)).alias("unseen")
    gain = F.when(is_word, F.log1p(F.col("count") / SMOOTHING)).otherwise(F.ln("count"))
    is_first = F.row_number().over(Window.partitionBy("word").orderBy("category")) == 1
    return counts.join(
        materialize_lookup(counts.groupBy("category").agg(unseen)), "category"
    ).select(
        "word",
        "category",
        (gain / LOG_UNIT).cast("bigint").alias("gain"),
        "unseen",
        (is_word & is_first).alias("known"),
    )


def suggest_types(training: DataFrame, products: DataFrame) -> DataFrame:
    """Fit on ``training`` and return each product's most probable category and its probability.

    Out-of-vocabulary words are ignored, and ties go to the category that sorts first. Without any
    labelled training rows the prediction is null.
    """
    product_cols = ["product_id", "product_type"]
    labelled = training.filter(F.isnotnull("product_type"))
    tokens = labelled.select(F.col("product_type").alias("category"), _explode_tokens())
    counts = checkpoint_frame(tokens.groupBy("word", "category").count())
    vocab_size = counts.select("word").distinct().count() - 1
    if vocab_size < 0:
        no_prediction = {
            "predicted_type": F.lit(None).cast("string"),
            "confidence": F.lit(0.0),
        }
        return products.select(product_cols).withColumns(no_prediction)

    product_window = Window.partitionBy(product_cols)
    known_word_count = F.sum(F.count_if("known")).over(product_window)
    score = F.sum("gain") * LOG_UNIT + known_word_count * F.max("unseen")
    odds = F.exp(F.col("score") - F.max("score").over(product_window))
    return (
        products.select(*product_cols, _explode_tokens())
        .join(materialize_lookup(_fit_naive_bayes(counts, vocab_size)), "word")
        .groupBy(*product_cols, "category")
        .agg(score.alias("score"))
        .withColumn("odds", odds.cast("decimal(20,15)"))
        .groupBy(product_cols)
        .agg(
            F.min_by("category", F.struct(-F.col("score"), "category")).alias(
                "predicted_type"
            ),
            (1 / F.sum("odds").cast("double")).alias("confidence"),
        )
    )


def product_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled products loaded before ``cutoff`` and predict a type for all others."""
    products = repartition_small_scan(
        read_entity(spark, data_dir, PRODUCT), PRODUCT.id_column
    )
    before_cutoff = F.col("load_dttm") < stamp(datetime.combine(cutoff, time()))
    is_training = F.isnotnull("product_type") & before_cutoff
    return suggest_types(products.filter(is_training), products.filter(~is_training))
