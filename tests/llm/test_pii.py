import random
import re
from collections import Counter

import numpy as np
import pytest

from loadbay.llm.pii import SpanModel, find_pii, redact_pii, train_span_model
from loadbay.llm.pii_labelers import LABELERS
from loadbay.llm.queries import pii_spans
from loadbay.llm.weak_supervision import estimate_accuracies, fit_logistic
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    generate_text,
    uses_python_udf,
    sha256,
)

# All names, numbers, addresses and keys in this file are synthetic test data.


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def luhn(value):
    weighted = [
        digit * (1 + pos % 2) for pos, digit in enumerate(extract_digits(value)[::-1])
    ]
    return (
        16 <= len(weighted) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_high_confidence_spans(df):
    return Counter(
        (row.doc_id, frozenset(tuple(span)[:3] for span in row.spans if span.certain))
        for row in df.collect()
    )


def generate_labeled_sentences(seed):
    """Generate sentences paired with the set of PII values each contains, which may be empty."""
    rng = random.Random(seed)

    def random_chars(count, alphabet="0123456789"):
        return "".join(rng.choices(alphabet, k=count))

    positives = [
        ('token = "{}"', "7a" + random_chars(38, "0123456789abcdef")),
        ("password={}", "b7" + random_chars(16, "0123456789abcdef")),
        ("pwd={}", random_chars(8, "abcdefg")),
        ("uses {} daily", "AKIA" + random_chars(16, "ABCDEFGHJKLMNPQRSTUVWXYZ234567")),
        ("call {} now", f"({random_chars(3)}) 555-{random_chars(4)}"),
        ("has {} on file", f"000-{random_chars(2)}-{random_chars(4)}"),
        ("passport no. {}", random_chars(9)),
        (
            "met {} there",
            f"{rng.choice(['Anna', 'José', 'Peter'])} Q{random_chars(5, 'aeilmn')}",
        ),
        ("said Dr. {}", f"Z{random_chars(4, 'aeilmn')} Q{random_chars(5, 'aeilmn')}"),
    ]
    negatives = [
        f"commit 7a{random_chars(38, '0123456789abcdef')}",
        f"order {random_chars(9)}",
        f"on 2024-06-{random_chars(2)} it was {random_chars(3)}.{random_chars(6)}",
        "under the General Public License near Martin Street and Green Valley",
    ]
    return [(template.format(value), {value}) for template, value in positives] + [
        (s, set()) for s in negatives
    ]


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    result_df = pii_spans(spark, corpus_dir)
    assert not uses_python_udf(result_df)
    actual = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text, _ in corpus:
        spans = find_high_confidence_spans(text)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        ]
        assert tuple(actual[doc_id])[1:6] == (*counts, sha256(formatted_spans))
        secrets = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer('token = "(.+?)"', text)
        ]
        assert actual[doc_id].spans.startswith(formatted_spans)
        assert set(secrets) <= set(actual[doc_id].spans.split(","))
        assert re.search(r"\d\d", text) or spans or not actual[doc_id].spans


def test_high_confidence_spans_in_edge_case_and_random_rows(documents):
    rng = random.Random(1)
    fragments = [*"a.@-+ (é😀\n09", "1.2", "255", "256", "007", "x@y.z", "+49 30"]
    fragments.append("4111 1111 1111 1111")
    rows = [
        *EDGE_CASE_ROWS,
        (-1, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 1.2.3.999.1 +12345678+12345678"),
    ]
    rows += [(n, "".join(rng.choices(fragments, k=40))) for n in range(800)]
    expected = Counter(
        (doc_id, frozenset(find_high_confidence_spans(text))) for doc_id, text in rows
    )
    assert collect_high_confidence_spans(find_pii(documents(rows))) == expected


def test_long_repetitive_texts_and_many_spans(documents):
    texts = ["7" * 200_000, "1 " * 100_000, "a" * 200_000 + " @", "Ab " * 50_000]
    rows = [*enumerate(texts), (4, "a@b" + ".c" * 100_000), (5, "é 10.0.0.1 " * 20_000)]
    span_counts_df = find_pii(documents(rows)).selectExpr("doc_id", "size(spans)")
    assert dict(span_counts_df.collect()) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 20_000}


def test_classifier_detects_injected_pii_without_false_positives(documents):
    cases = [case for seed in range(20) for case in generate_labeled_sentences(seed)]
    rows = [
        (n, f"{generate_text(n, 8)} {sentence} {generate_text(n, 8)}")
        for n, (sentence, _) in enumerate(cases)
    ]
    for row in find_pii(documents(rows)).collect():
        text = rows[row.doc_id][1]
        assert {text[span.start : span.end] for span in row.spans} == cases[row.doc_id][
            1
        ]


def test_classifier_outperforms_majority_vote_on_held_out_spans(documents):
    def generate_cases(seed):
        """Generate cases that add an ID format no labeler matches, mostly after a known keyword."""
        rng = random.Random(seed)
        ids = ["{}/{}/{}".format(*rng.sample(range(100, 999), 3)) for _ in range(6)]
        templates = ["passport {}"] * 5 + ["{} still"]
        negatives = [(f"about {rng.randrange(10**8, 10**9)}0 grains", set())]
        invalid_card = next(
            n for _ in range(99) if not luhn(n := str(rng.randrange(10**15, 10**16)))
        )
        negatives.append((f"part {invalid_card}", set()))
        return (
            generate_labeled_sentences(seed)
            + [(t.format(value), {value}) for t, value in zip(templates, ids)]
            + negatives
        )

    def build_labeled_corpus(seeds):
        cases = [case for seed in seeds for case in generate_cases(seed)]
        rows = [
            (n, f"{generate_text(n, 8, 4000)} {sentence}")
            for n, (sentence, _) in enumerate(cases)
        ]
        return rows, {
            (n, value) for n, (_, values) in enumerate(cases) for value in values
        }

    def predict(model):
        results = find_pii(documents(held_out), model).collect()
        return {
            (n, held_out[n][1][span.start : span.end])
            for n, spans in results
            for span in spans
        }

    (train_rows, _), (held_out, expected) = build_labeled_corpus(
        range(60)
    ), build_labeled_corpus(range(100, 120))
    trained_model = train_span_model(documents(train_rows))
    votes = [labeler.vote for labeler in LABELERS for _ in labeler.clues]
    assert len(expected - predict(SpanModel({}, 0, votes, [], []))) == 20
    assert (predicted := predict(trained_model)) <= expected and len(
        expected - predicted
    ) <= 2
    deltas = [
        abs(trained_model.accuracies[labeler.name] - labeler.presumed_accuracy)
        for labeler in LABELERS
    ]
    assert (
        sum(delta > 0.02 for delta in deltas) >= 2
    ), "labelers that meet learn from each other"


def test_redaction_preserves_all_rows_and_columns(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é Jane Doe, j@1.2.3.4 or +1 202 555 0100 😀"),
        (2, "a@b.example"),
    ]
    redacted_df = redact_pii(documents(rows))
    expected = [*EDGE_CASE_ROWS, (1, "é [NAME], [EMAIL] or [PHONE] 😀"), (2, "[EMAIL]")]
    assert redacted_df.dtypes == documents(rows).dtypes
    assert collect_multiset(redacted_df.drop("n_chars")) == collect_multiset(
        documents(expected).drop("n_chars")
    )
    assert redacted_df.where("NOT n_chars <=> length(text)").isEmpty()


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = true_labels * np.where(rng.random((50_000, 4)) < accuracies, 1, -1)
    vote_patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    estimated = estimate_accuracies(vote_patterns, counts, np.full(4, 0.7))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_logistic_fit_recovers_weights():
    features = np.random.default_rng(1).integers(0, 2, (64, 3))
    weights = np.array([2, -3, 0.5])
    targets = 1 / (1 + np.exp(-features @ weights))
    assert fit_logistic(features, targets, np.full(64, 1000)) == pytest.approx(
        weights, abs=0.01
    )


def test_empty_table(documents):
    assert find_pii(documents([])).collect() == []
