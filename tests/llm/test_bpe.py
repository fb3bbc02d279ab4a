import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import bpe
from loadbay.llm.blocks import iter_blocks
from loadbay.llm.bpe import (
    chunk_by_content,
    count_tokens,
    decode_documents,
    encode_documents,
    merge_chunk_tokens,
)
from loadbay.llm.queries import bpe_round_trip
from loadbay.llm.tokenizer import DEFAULT_TOKENIZER, ByteLevelBpe
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, sha256

# Fragments that are context-sensitive for the split pattern, special token or UTF-8 handling.
EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0\u2003\u180e\u200b\ufffd'1.é漢😀"]
EDGE_CASE_CHARS += ["  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBpe()


def encode_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_corpus_matches_reference_tokenizer(spark, corpus_dir, corpus, library):
    expected = Counter()
    for doc_id, text, _ in corpus:
        ids = encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded)
        ] += 1
    assert collect_multiset(bpe_round_trip(spark, corpus_dir)) == expected


def test_edge_case_and_long_rows_round_trip(documents, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 300_000)),
        (2, "漢字かな" * 3000),
        (3, "".join(EDGE_CASE_CHARS) * 50),
    ]
    rows += [(4, " " * 50_000), (5, generate_text(2, 9000).replace(" ", ""))]
    encoded_df = encode_documents(documents(rows), chunk_bytes=32)
    expected = Counter(
        (doc_id, tuple(encode_token_ids(library, text))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in encoded_df.collect())
        == expected
    )
    assert collect_multiset(decode_documents(encoded_df)) == Counter(
        (doc_id, t or "") for doc_id, t in rows
    )
    expected_counts = Counter((doc_id, len(ids)) for doc_id, ids in expected.elements())
    assert collect_multiset(count_tokens(documents(rows))) == expected_counts


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=40),
    st.integers(1, 9),
)
def test_merged_chunk_tokens_match_full_text_encoding(
    library, tokenizer, fragments, chunk_bytes
):
    text = "".join(fragments)
    chunks = [
        tokenizer.encode(chunk)
        for chunk in chunk_by_content(text.encode(), chunk_bytes)
    ]
    assert merge_chunk_tokens(tokenizer, chunks).tolist() == encode_token_ids(
        library, text
    )


@pytest.mark.parametrize("piece", [" \xa0", "ab"])
def test_encodes_long_repeated_sequence(library, tokenizer, piece):
    text = piece * 600_000
    assert tokenizer.encode(text.encode()).tolist() == encode_token_ids(library, text)


def test_chunking_is_shift_invariant():
    passage = generate_text(3, 5000).encode()
    original_chunks = chunk_by_content(passage, 256)
    assert len(original_chunks) > 50
    assert set(original_chunks[1:-1]) <= set(
        chunk_by_content(b"a new start " + passage + b" and end", 256)
    )


def test_duplicate_passage_across_partitions_is_encoded_once(
    documents, library, monkeypatch, tmp_path
):
    log_path = tmp_path / "encoded"

    class RecordingTokenizer(ByteLevelBpe):
        def encode(self, text):
            with log_path.open("a") as log_file:
                log_file.write(f"{text.hex()}\n")
            return super().encode(text)

    monkeypatch.setattr(bpe, "ByteLevelBpe", RecordingTokenizer)
    passage = generate_text(3, 3000)
    rows = [(n, f"{generate_text(n + 10, 5 + n)} {passage}") for n in range(6)]
    partitioned_df = documents(rows[:3]).union(documents(rows[3:]))
    encoded = dict(encode_documents(partitioned_df, chunk_bytes=256).collect())
    assert encoded == {doc_id: encode_token_ids(library, text) for doc_id, text in rows}
    encode_counts = Counter(log_path.read_text().split())
    shared_chunks = [
        chunk
        for chunk in chunk_by_content(passage.encode(), 256)[1:]
        if len(chunk) > 64
    ]
    assert len(shared_chunks) > 20
    assert {encode_counts[chunk.hex()] for chunk in shared_chunks} == {1}


def test_nondeterministic_blocks_do_not_affect_results(documents, library, monkeypatch):
    def assign_random_block_ids(batches):
        return ((os.urandom(1)[0] % 3, block) for block in iter_blocks(batches, 4000))

    monkeypatch.setattr(bpe, "_numbered_blocks", assign_random_block_ids)
    rows = [(n, generate_text(n % 5, 300)) for n in range(30)]
    encoded = encode_documents(documents(rows), chunk_bytes=64).collect()
    assert sorted(map(tuple, encoded)) == [
        (n, encode_token_ids(library, text)) for n, text in rows
    ]


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library):
    id_sequences = [
        [],
        [127],
        [158, 222],
        [50256, 64],
        [99_999, 65],
        list(range(90, 260)),
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(id_sequences), (6, None), (7, [None, -1, 64])],
        "doc_id long, ids array<int>",
    )
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert collect_multiset(decode_documents(encoded_df)) == Counter(
        enumerate([*expected_texts, "", "a"])
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_table(documents):
    assert decode_documents(encode_documents(documents([]))).collect() == []
