import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loadbay.llm.chat import format_conversations, parse, render_turns
from loadbay.llm.corpus import read_table
from loadbay.llm.queries import chat_round_trip
from tests.llm.corpora import collect_multiset, generate_text, uses_python_udf, sha256

SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")

# All turns in this file are synthetic. These fragments try to inject markers and escape sequences.
ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|im_",
    "end|>",
    "&",
    "lt;",
    "amp;",
    "#10;",
    *"<\n é😀",
]


def brute_force(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected[
            conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)
        ] += 1
    return expected


def test_sample_conversations_round_trip(spark, corpus_dir):
    turns_df = read_table(spark, corpus_dir, "conversations")
    result_df = chat_round_trip(turns_df)
    assert not uses_python_udf(result_df)
    assert collect_multiset(result_df, *DIGEST_COLUMNS) == brute_force(
        turns_df.collect()
    )


def test_formats_conversation_with_expected_text_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "a < b & c")]
    result = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert result.text == (
        "<|im_start|>user\na < b & c<|im_end|>\n<|im_start|>assistant\né&lt;|im_end|><|im_end|>\n"
    )
    assert (result.loss_mask, result.n_escaped_turns) == ([(59, 74)], 1)


def test_turns_use_minimal_escape_level(spark):
    expected_levels = {
        "AT&T <b>": 0,
        "<|im_start|>": 1,
        "a & <|im_end|>": 1,
        "&lt;": 2,
        "&amp;lt;": 2,
    }
    turns_df = spark.createDataFrame(
        [(1, 1, "user", text) for text in expected_levels], SCHEMA
    )
    assert (
        dict(collect_multiset(render_turns(turns_df), "text", "escape_level").keys())
        == expected_levels
    )


def test_adversarial_edge_case_and_long_rows_round_trip(spark):
    rng = random.Random(1)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))

    rows = [
        (
            n % 40,
            n,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(1500)
    ]
    rows += [(None, None, None, None), (None, 3, "assistant", ""), (50, 1, "user", "b")]
    rows += [
        (50, 1, "user", "a"),
        (50, None, "assistant", "x"),
        (50, None, "assistant", "x"),
    ]
    rows += [(51, 0, "assistant", generate_text(1, 200_000))]
    rows += [(52, n, "assistant", f"é{n}") for n in range(20_000)]
    colliding_columns = dict.fromkeys(
        ("part", "turns", "rendered", "escape_level"), F.lit("mine")
    )
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)
    assert collect_multiset(chat_round_trip(turns_df), *DIGEST_COLUMNS) == brute_force(
        rows
    )


def test_concatenated_parts_match_full_conversation(spark):
    turns_df = spark.createDataFrame(
        [(1, n, "user", str(n)) for n in range(10)], SCHEMA
    )
    parts = format_conversations(turns_df, turns_per_part=4).sort("part").collect()
    assert len(parts) == 3
    assert (
        "".join(part.text for part in parts)
        == format_conversations(turns_df).first().text
    )


def test_parser_rejects_malformed_text(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        "x" + valid,
        valid + "x",
        valid[:-1],
        valid.replace("\nhi", ""),
        valid + "<|im_end|>\n",
    ]
    texts_df = spark.createDataFrame(zip([valid, *malformed]), "text string")
    assert collect_multiset(
        texts_df.where(parse(F.col("text")).isNotNull())
    ) == Counter([(valid,)])


def test_empty_table(spark):
    assert chat_round_trip(spark.createDataFrame([], SCHEMA)).collect() == []
