"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the documents,
labels and benchmark tables. Each stage's output is materialized as Parquet and read back by the next,
so losing an executor recomputes at most part of one stage. Intermediate output is deleted as soon as
the next stage's output is written.

Every stage treats null text as empty, never truncates text, and returns an empty result for empty
input. All stages except the last preserve the columns of ``docs``, including extra columns and
columns containing nulls.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.llm import queries
from stowline.llm.decontamination import drop_contaminated
from stowline.llm.secret_ledger import SecretLedger, redact_secrets
from stowline.llm.simhash import drop_near_duplicates
from stowline.llm.toxicity import drop_toxic, train_toxicity
from stowline.session import build_session
from stowline.sinks.files import write_table
from stowline.storage.workspace import materialize_steps, scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Only the text is scored, so identical texts get the same prediction. If the labels provide no
    training signal, all documents are kept.
    """
    return drop_toxic(
        docs,
        train_toxicity(
            docs, queries.read_training_labels(spark, sf_dir, queries.TOXICITY_FOLDS)
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one document per cluster of near-duplicates.

    The lowest id is kept (nulls last), with ties broken by content. Exact duplicate rows are reduced
    to one, and all texts without words count as a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked independently, even if its id is null or duplicated. Texts without words are kept.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted rows.

    No rows are dropped, and duplicate rows are each redacted. Rows without secrets are unchanged,
    so null text stays null.
    """
    return redact_secrets(
        docs, SecretLedger(spark, scratch_folder(spark)), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences.

    Every row is packed, even if its id is null or duplicated. Empty text yields only the end token.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed chunks of the remaining documents."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(queries.read(spark, sf_dir, "documents"), steps)


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="the folder that holds the input tables")
    parser.add_argument("output", help="the folder to write the packed pieces to")
    args = parser.parse_args()
    write_table(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
