"""Report queries that run each operator on a corpus directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.bpe import encode_documents
from loadbay.llm.chat import format_conversations, extract_masked_texts, parse
from loadbay.llm.collocations import mine_collocations
from loadbay.llm.corpus import read_table
from loadbay.llm.exact_dedup import exact_copies
from loadbay.llm.hard_negatives import mine_hard_negatives
from loadbay.llm.line_dedup import remove_repeated_chunks
from loadbay.llm.packing import pack_documents
from loadbay.llm.pii import find_pii
from loadbay.llm.pii_labelers import KINDS
from loadbay.llm.quality import assess_quality
from loadbay.llm.sharding import choose_shard_bytes, write_shards
from loadbay.llm.simhash import find_near_duplicates
from loadbay.llm.suffix_dedup import MIN_PASSAGE_WORDS, remove_repeats
from loadbay.llm.warc import read_warc, resolve_revisits, write_warc
from loadbay.sources.scratch import new_scratch_path


def best_fit_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, corpus_dir))


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove runs of lines that already appear in an earlier document."""
    return remove_repeated_chunks(read_table(spark, corpus_dir))


def simhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, corpus_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def exact_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which member is kept."""
    return exact_copies(read_table(spark, corpus_dir)).drop("row_key")


def suffix_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte count in long repeated substrings and a digest of the remainder.

    Also includes the byte count in repeated passages of over 50 words, and the text with both
    kinds of duplicate removed.
    """

    def sum_span_lengths(spans_col: str) -> str:
        return f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"

    return remove_repeats(
        read_table(spark, corpus_dir), min_words=MIN_PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{sum_span_lengths('removed')} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"{sum_span_lengths('passages')} AS n_passage_bytes",
        "text",
    )


def hash_sharding(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write shards to the checkpoint directory and return each document's shard assignment."""
    documents = read_table(spark, corpus_dir)
    return write_shards(
        documents, new_scratch_path(spark, "shards"), choose_shard_bytes(documents)
    )


def pii_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of those marked `certain`."""
    pii_df = find_pii(read_table(spark, corpus_dir))
    pii_df = pii_df.select("doc_id", F.explode(F.array("spans")).alias("spans"))
    count_cols = [
        F.expr(
            f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
        )
        for kind in KINDS
        if kind.certain
    ]
    certain_spans = _format_spans(F.filter("spans", lambda span: span["certain"]))
    span_cols = F.sha2(certain_spans, 256).alias("base_sha256"), _format_spans(
        F.col("spans")
    ).alias("spans")
    return pii_df.select(
        "doc_id", *count_cols, *span_cols, F.size("spans").cast("long").alias("n_spans")
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_documents(
        read_table(spark, corpus_dir), decode_again=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics, perplexity and quality filter result."""
    return assess_quality(read_table(spark, corpus_dir)).drop("row_key")


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write pages to a WARC archive in the checkpoint directory and read the records back."""
    archive_path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, corpus_dir, "pages"), archive_path)
    return resolve_revisits(read_warc(spark, archive_path, payloads=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
        "offset",
    )


def phrase_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top-scoring collocations for each language."""
    return mine_collocations(read_table(spark, corpus_dir))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for each row whose `vec_id` is a multiple of 100."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and masked text."""
    parsed_struct = F.struct(
        parse(F.col("text")).alias("turns"),
        F.array_join(extract_masked_texts(F.col("text"), F.col("loss_mask")), "").alias(
            "trained"
        ),
    )
    parsed_df = format_conversations(turns).select(
        "*", F.inline(F.array(parsed_struct))
    )
    turns_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_expr}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "n_escaped_turns",
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated "kind:start:end" entries, sorted by kind and then start."""
    kinds = F.lit([kind.name for kind in KINDS])

    def to_sortable_struct(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            F.array_position(kinds, span["kind"]), span["start"], label.alias("label")
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
    )
