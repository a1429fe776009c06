"""Text classifiers that fill in missing labels: tweet language from text,
and news category from title, description and source.

Both are Spark ML pipelines (tokens, hashed term counts, multinomial naive
Bayes): training is one distributed pass that sums term counts per label,
and prediction is a map over the rows to label.

Labels that are themselves words of the text (a news category written as
the first word of the description) are learned by a second model, a
position rule: from the training rows it measures, for each field and word
position, how often the word there equals the label when it is a known
label, and it predicts with the most precise position that holds a known
label.  Rows without such a word keep the naive Bayes prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzscope.functions.text import tokenize

NUM_FEATURES = 1 << 16
RULE_MIN_PRECISION = 0.5


def plain_words(text: Column) -> Column:
    """Lower-cased words with punctuation, symbols and digits removed."""
    return tokenize(F.regexp_replace(F.lower(text), r"[\p{P}\p{S}\d]", " "))


def text_features(text: Column) -> Column:
    """Lower-cased words of a text, plus character trigrams of each word,
    which carry the spelling of a language even for unseen words."""
    words = plain_words(text)
    grams = F.flatten(
        F.transform(
            words,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(F.concat(F.lit("^"), w, F.lit("$"))) - 2, F.lit(1))),
                lambda i: F.concat(F.lit("#"), F.substring(F.concat(F.lit("^"), w, F.lit("$")), i, 3)),
            ),
        )
    )
    return F.concat(words, grams)


def fit_predict(
    labelled: DataFrame,
    to_label: DataFrame,
    features: Column,
    label: str = "label",
    smoothing: float = 0.1,
) -> DataFrame:
    """Train on ``labelled`` (with column ``label``) and predict a label for
    every row of ``to_label``; predictions are always labels seen in
    training.  ``features`` is an array<string> column expression valid on
    both inputs.  Returns ``to_label`` plus ``prediction_label``."""
    indexer = StringIndexer(inputCol=label, outputCol="label_index", handleInvalid="skip")
    hashing = HashingTF(inputCol="_terms", outputCol="features", numFeatures=NUM_FEATURES)
    bayes = NaiveBayes(labelCol="label_index", featuresCol="features", smoothing=smoothing, modelType="multinomial")
    train = labelled.withColumn("_terms", features)
    model = Pipeline(stages=[indexer, hashing, bayes]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="prediction_label", labels=labels)
    scored = model.stages[2].transform(model.stages[1].transform(to_label.withColumn("_terms", features)))
    return back.transform(scored).drop("_terms", "features", "rawPrediction", "probability", "prediction")


def _placed_words(name: str, words: Column, precision: Column) -> Column:
    """Each word of a field with what orders it among the candidates of its row."""
    return F.transform(
        words,
        lambda w, i: F.struct(
            F.get(precision, i).alias("precision"), (-i).alias("earlier"), F.lit(name).alias("field"), w.alias("token")
        ),
    )


def position_rule_label(labelled: DataFrame, fields: dict[str, Column], label: str = "label") -> Column:
    """Learn the word-position rule from ``labelled``.  Returns the label that it names
    for a row, null where no word at a learned position is a label seen in training.
    ``fields`` maps a field name to an array<string> column of its words, valid on
    ``labelled`` and on the rows to label.

    What is learned, the labels and a precision for each position, is as small as the
    classifier's own list of labels, so it is part of the column and rows stay where
    they are."""
    known = [row[0] for row in labelled.select(label).distinct().collect()]
    nothing = F.array().cast("array<double>")
    words = F.concat(*[_placed_words(name, found, nothing) for name, found in fields.items()])
    seen = labelled.select(label, F.inline(F.filter(words, lambda word: word["token"].isin(known))))
    right = F.avg((F.col("token") == F.col(label)).cast("double"))
    rules = seen.groupBy("field", "earlier").agg(right.alias("precision")).where(F.col("precision") >= RULE_MIN_PRECISION)
    learned = {(row["field"], -row["earlier"]): row["precision"] for row in rules.collect()}
    candidates = []
    for name, found in fields.items():
        last = max((pos for field, pos in learned if field == name), default=-1)
        precision = F.array(*[F.lit(learned.get((name, pos))) for pos in range(last + 1)]).cast("array<double>")
        candidates.append(_placed_words(name, F.slice(found, 1, last + 1), precision))
    named = F.filter(F.concat(*candidates), lambda word: word["precision"].isNotNull() & word["token"].isin(known))
    return F.array_max(named)["token"]
