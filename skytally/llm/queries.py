"""Queries that run each operator on a full table in a data directory, with production parameters.

Texts and token ids are reported as digests, so results are compact enough to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.chunk_dedup import remove_repeated_chunks
from skytally.llm.decontamination import find_benchmark_leaks
from skytally.llm.jaccard_join import jaccard_components
from skytally.llm.language_id import identify_languages, train_language_model
from skytally.llm.packing import (
    tokenize_and_split,
    pack_pieces,
    estimate_packing_groups,
)
from skytally.llm.quality import evaluate_quality, train_quality_model
from skytally.llm.secret_scan import PATTERNS, scan_secrets, train_secret_model
from skytally.llm.suffix_dedup import remove_repeated_passages
from skytally.llm.token_counts import count_tokens
from skytally.llm.url_filter import ALLOW, BLOCK, filter_urls
from skytally.sources.tables import table_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, name))


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    verdicts = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )


def _build_removal_report(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 50-byte substrings that occur in an earlier document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _build_removal_report(remove_repeated_passages(documents))


def run_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of content-defined chunks that occur in an earlier document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _build_removal_report(remove_repeated_chunks(documents))


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents, and count and list the benchmark items in each."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_items = F.size("leaks").cast("long").alias("n_items")
    return find_benchmark_leaks(*tables).select(
        "doc_id", "contaminated", n_items, "leaks"
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents, PACKING_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    digests = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(digests, SEQUENCE_TOKENS, estimate_packing_groups(documents))


def run_secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and all spans."""
    documents = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(documents, train_secret_model(documents)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    n_segments = F.size("segments").cast("long").alias("n_segments")
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text counts and verdicts, using documents labelled as good for the trusted sample."""
    documents = read_corpus_table(spark, data_dir, "documents")
    trusted = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = evaluate_quality(documents, train_quality_model(documents, trusted))
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "score")
