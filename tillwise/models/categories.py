"""A naive Bayes classifier that predicts a stock record's category from its description."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of hashed word features, which bounds the model size regardless of vocabulary size.
WORD_FEATURES = 2**15


def predict_categories(training: DataFrame, stock: DataFrame) -> DataFrame:
    """Train on the ``category`` labels in ``training`` and add ``predicted_category`` to ``stock``.

    Both inputs need ``description_1``. A record without words gets the most frequent category.
    Predictions are null if ``training`` is empty.
    """
    if training.isEmpty():
        return stock.withColumn("predicted_category", F.lit(None).cast("string"))

    def with_text(df: DataFrame) -> DataFrame:
        return df.withColumn("text", F.coalesce("description_1", F.lit("")))

    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(training)
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}]+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(with_text(training)))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labels,
    )
    predictions = label_decoder.transform(model.transform(with_text(stock)))
    return predictions.select(*stock.columns, "predicted_category")
