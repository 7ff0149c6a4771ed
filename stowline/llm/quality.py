"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL.

Features are normalized by text length because quality depends on relative frequencies. The n-grams capture
punctuation and repetition, so the model can detect low-quality text made up of words not seen in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.llm.ftrl import FeatureConfig, LinearModel, TrainingConfig, fit

FEATURES = FeatureConfig(
    patterns=((0,), (0, 1)), length_power=0.5, symbols=True, ditto=True
)
TRAINING = TrainingConfig(alpha=3.0, beta=0.1, l1=0.1, l2=0.0, epochs=3)


def train_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TRAINING
) -> LinearModel:
    """Train a classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), where 1 means high quality.

    See :func:`~stowline.llm.ftrl.fit` for label edge cases. With no labels, every text is classified as high quality.
    """
    return fit(
        docs,
        labels.select("doc_id", col("quality").alias("label")),
        FEATURES,
        training,
        prior=0.9,
    )
