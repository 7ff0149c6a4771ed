"""Predefined corpus reports of the form ``query(spark, data_dir)``, each applying one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    signum,
    size,
    sort_array,
    struct,
    transform,
)

from stowline.llm.decontamination import find_contamination
from stowline.llm.ftrl import LinearModel
from stowline.llm.licences import scan_licences
from stowline.llm.packing import pack_pieces
from stowline.llm.quality import train_quality
from stowline.llm.rows import text_or_empty
from stowline.llm.secret_ledger import SecretLedger
from stowline.llm.secret_rules import BASE_RULES, RULES
from stowline.llm.sharding import shuffle_into_shards
from stowline.llm.simhash import find_near_duplicate_groups
from stowline.llm.site_templates import extract_main_text
from stowline.llm.tokens import tokenize_into_pieces
from stowline.llm.toxicity import train_toxicity
from stowline.storage.workspace import work_folder

SHARDS = 16
SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
# The number of folds that the labels are split into, and the fold that is held out of training.
TOXICITY_FOLDS = (5, 0)
QUALITY_FOLDS = (3, 1)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row counts and report each one's position, size and checksum."""
    sharded_df = shuffle_into_shards(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        SHARDS,
        from_files=True,
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    extracted_df = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licence phrases and notices per document. The score is the highest coverage; a phrase counts as 0.5."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licences(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        greatest(array_max("notices.coverage"), signum(size("phrases")) / 2).alias(
            "score"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, excluding held-out labels from training."""
    docs = read(spark, data_dir, "documents")
    return _scores(
        docs,
        train_toxicity(docs, read_training_labels(spark, data_dir, TOXICITY_FOLDS)),
        TOXICITY_FOLDS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    docs = read(spark, data_dir, "documents")
    return _scores(
        docs,
        train_quality(docs, read_training_labels(spark, data_dir, QUALITY_FOLDS)),
        QUALITY_FOLDS,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_plan(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a digest of the matched item ids."""
    contamination_df = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of the base-rule findings."""
    ledger = SecretLedger(spark, work_folder(spark, "secret-ledger"))
    scanned_df = ledger.scan(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    rule_kinds = lit([rule.kind for rule in RULES])

    def to_sortable_span(finding: Column) -> Column:
        formatted = concat_ws(":", finding.kind, finding.start, finding.end).alias(
            "shown"
        )
        return struct(
            finding.start.alias("start"),
            array_position(rule_kinds, finding.kind).alias("rule_no"),
            formatted,
        )

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "bigint"
        )

    spans = sort_array(transform("findings", to_sortable_span))
    base_spans = F.filter(spans, lambda span: span.rule_no <= len(BASE_RULES))
    return scanned_df.select(
        "doc_id",
        *(count_findings(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        sha2(array_join(base_spans.shown, ","), 256).alias("base_sha256"),
        array_join(spans.shown, ",").alias("spans"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing token ids with a checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_ID, by_words=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, folds: tuple[int, int]
) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read(spark, data_dir, "labels").filter(~_is_held_out(*folds))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the Parquet tables: documents, labels, benchmark or pages."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def _scores(docs: DataFrame, model: LinearModel, folds: tuple[int, int]) -> DataFrame:
    scored_df = model.classify(docs.select("doc_id", "text"))
    return scored_df.select(
        "doc_id", _is_held_out(*folds).alias("held_out"), "score", "predicted"
    )
