"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, pack.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
See each operator for its handling of nulls, ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm.corpus import checkpoint, read_table
from loadbay.llm.exact_dedup import drop_exact_copies
from loadbay.llm.packing import pack_texts
from loadbay.llm.pii import redact_pii
from loadbay.llm.quality import drop_low_quality
from loadbay.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outside their language's perplexity range."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (Hamming distance <= 2) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars`. No rows are dropped."""
    return redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per piece with its token ids."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing after each stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
