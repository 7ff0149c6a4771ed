"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Length normalisation is mild, so a few insults still affect the score of a long text. The L1 penalty
keeps the weights sparse enough to be serialised with each task.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stowline.llm.ftrl import FeatureConfig, LinearModel, TrainingConfig, fit
from stowline.llm.rows import text_or_empty, unwrap_row, wrap_row

logger = logging.getLogger(__name__)

# Unigrams, bigrams, and skip-grams with a gap of one or two words.
FEATURES = FeatureConfig(
    patterns=((0,), (0, 1), (0, 2), (0, 3)), length_power=0.25, stems=(5, 7)
)
TRAINING = TrainingConfig(
    alpha=2.0, beta=0.2, l1=0.7, l2=0.0, epochs=6, dropout=0.25, by_odds=True
)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TRAINING
) -> LinearModel:
    """Train a toxicity classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    See :func:`~stowline.llm.ftrl.fit` for how irregular labels are handled. With no labels, the model
    classifies every text as non-toxic.
    """
    return fit(
        docs,
        labels.select("doc_id", col("toxic").alias("label")),
        FEATURES,
        training,
        prior=0.1,
    )


def drop_toxic(
    docs: DataFrame, model: LinearModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged.

    A constant model can't distinguish between texts, so in that case log a warning and return all documents.
    """
    if model.is_constant:
        logger.warning(
            "the toxicity model has learnt no feature, so no document is dropped"
        )
        return docs
    return unwrap_row(
        model.classify(wrap_row(docs, text=text_or_empty()), threshold).filter(
            col("predicted") == 0
        )
    )
