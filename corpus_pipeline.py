"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All but the last return the columns of `docs`. See each
operator's docstring for how it handles nulls, duplicates and other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.decontamination import drop_contaminated
from skytally.llm.jaccard_join import drop_near_duplicates
from skytally.llm.language_id import filter_by_language_score, train_language_model
from skytally.llm.packing import pack_documents
from skytally.llm.secret_scan import redact_secrets, train_secret_model
from skytally.operators.pinning import checkpoint_state


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or in which no language covers half the words."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs, train_secret_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and its position in a sequence."""
    packed_df = pack_documents(
        docs,
        queries.PACKING_TOKENIZER,
        queries.END_OF_DOCUMENT,
        queries.SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table.

    Each result is checkpointed as Parquet in the shared directory, so losing an executor recomputes
    at most part of one stage. A stage's checkpoint is deleted once the next one is complete.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        checkpoint = (
            checkpoint.replaced_by(result_df)
            if checkpoint
            else checkpoint_state(result_df)
        )
        docs = checkpoint.frame
    return docs
