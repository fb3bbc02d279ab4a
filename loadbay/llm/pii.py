"""PII detection and redaction by weak supervision, using only DataFrame operations.

Permissive patterns generate candidate spans, and the regex, gazetteer and context labelers in
`pii_labelers` vote on each. The first pass counts the candidates across the corpus by matched
labeling rules (`clues`), shape and preceding word. Expectation-maximisation estimates each
labeler's accuracy from the votes, and the resulting soft labels train a logistic span classifier.
Training also uses shape-only and context-only views of each labelled span, so the classifier
generalises to spans that no labeler covers. The second pass applies it as a column expression.
Text is never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import (
    running_max_ends,
    let,
    merge_spans,
    running_sum,
    replace_spans,
)
from loadbay.llm.corpus import checkpoint, texts
from loadbay.llm.pii_labelers import KINDS, LABELERS, SpanKind, span_shape
from loadbay.llm.weak_supervision import (
    estimate_accuracies,
    fit_categorical_logistic,
    fit_logistic,
    posterior,
)
from loadbay.operators.sizing import repartition_small_input

THRESHOLD = 0.5
CONTEXT_CHARACTERS = 32

# Maximum number of patterns, most frequent first, used to fit the shape and context weights.
MAX_PATTERNS = 50_000

# Number of hash buckets for each of the shape and preceding-word features.
NUM_HASHED_FEATURES = 2**14

# The soft label of a span on which all labelers abstain.
NO_VOTE_PRIOR = 0.05

_CLUES = [
    (labeler_index, rule)
    for labeler_index, labeler in enumerate(LABELERS)
    for rule in labeler.clues
]

# Masks over a pattern's (clues, shape, context, count) that zero out either context or shape.
_FEATURE_MASKS = ((1, 1, 0, 1), (1, 0, 1, 1))


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler, and the classifier's weights.

    Spans that match a labeling rule are scored with `clue_weights`. All other spans are scored by
    adding their shape and context weights to the negative `bias`.
    """

    accuracies: dict[str, float]
    bias: float
    clue_weights: list[float]
    shape_weights: list[float]
    context_weights: list[float]


def train_span_model(
    documents: DataFrame, max_patterns: int = MAX_PATTERNS
) -> SpanModel:
    """Fit rule weights on all candidates, and the other weights on the most frequent patterns."""
    spans = texts(documents, kind="string").select(
        F.explode(_find_candidate_spans(F.col("text"))).alias("s")
    )
    pattern_counts = checkpoint(
        spans.groupBy("s.clues", "s.shape", "s.context").count()
    )
    rule_masks, counts = _to_column_arrays(
        pattern_counts.groupBy("clues").sum("count").sort("clues").collect(), 2
    )
    prior_accuracies = np.array([labeler.presumed_accuracy for labeler in LABELERS])
    accuracies = estimate_accuracies(
        _compute_votes(rule_masks), counts, prior_accuracies
    )

    def get_soft_labels(rule_masks: np.ndarray) -> np.ndarray:
        return np.where(
            rule_masks > 0,
            posterior(_compute_votes(rule_masks), accuracies),
            NO_VOTE_PRIOR,
        )

    rule_weights = fit_logistic(
        _unpack_clue_bits(rule_masks), get_soft_labels(rule_masks), counts
    )
    ranked_patterns = pattern_counts.sort(
        F.desc("count"), F.xxhash64("clues", "shape", "context")
    )
    patterns = _to_column_arrays(ranked_patterns.take(max_patterns), 4)
    has_votes = patterns[0] > 0
    bias = _logit(NO_VOTE_PRIOR)
    masked_views = (
        patterns[:, has_votes] * np.array(mask)[:, None] for mask in _FEATURE_MASKS
    )
    rule_masks, *hashed_features, counts = np.hstack(
        [patterns[:, ~has_votes], *masked_views]
    )
    weights = rule_weights, *fit_categorical_logistic(
        hashed_features, get_soft_labels(rule_masks), counts, bias
    )
    accuracy_by_labeler = {
        labeler.name: accuracy
        for labeler, accuracy in zip(LABELERS, accuracies.tolist())
    }
    return SpanModel(
        accuracy_by_labeler, bias, *(table.round(4).tolist() for table in weights)
    )


def find_pii(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (`kind`, `start`, `end`, `certain`) by start.

    Offsets are in code points, and `end` is exclusive. Well-formed emails, IP addresses, card
    numbers and international phone numbers are marked `certain` and always included. Any other
    candidate is included if its probability exceeds `threshold` and no other span contains it. If
    `model` is omitted, one is trained on all the documents.

    Null and empty texts have no spans. Null ids and duplicate rows are processed like any other
    row, and long texts are searched in full. Other columns are ignored, and empty input produces
    empty output.
    """
    spans = _accepted_spans(
        F.col("text"), model or train_span_model(documents), threshold
    )
    output_spans = F.transform(
        spans, _fields(kind="kind", start="start", end="end", certain="certain")
    )
    return texts(documents, kind="string").select("doc_id", output_spans.alias("spans"))


def redact_pii(
    documents: DataFrame, model: SpanModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace each `find_pii` span with a tag such as "[EMAIL]", preserving all rows and columns.

    Overlapping or adjacent spans are merged and take the first span's tag. Null text stays null.
    If an `n_chars` column exists, it is updated to the length of the redacted text.
    """
    spans = _accepted_spans(
        F.col("text"), model or train_span_model(documents), threshold
    )
    byte_spans = F.transform(
        spans, _fields(start="byte_start", end="byte_end", kind="kind")
    )
    redacted_text = replace_spans(
        F.col("text"), merge_spans(byte_spans), _redaction_tag
    )
    redacted = repartition_small_input(documents).withColumn("text", redacted_text)
    if "n_chars" not in documents.columns:
        return redacted
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", length)


def _to_column_arrays(rows: list, n_columns: int) -> np.ndarray:
    return np.array(rows, np.int64).reshape(-1, n_columns).T


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))


def _unpack_clue_bits(rule_masks: np.ndarray) -> np.ndarray:
    return rule_masks[:, None] >> np.arange(len(_CLUES)) & 1


def _compute_votes(rule_masks: np.ndarray) -> np.ndarray:
    rule_to_labeler = np.eye(len(LABELERS))[
        [labeler_index for labeler_index, _ in _CLUES]
    ]
    return (_unpack_clue_bits(rule_masks) @ rule_to_labeler > 0) * [
        labeler.vote for labeler in LABELERS
    ]


def _array_literal(values: list[float]) -> Column:
    """Build an array column that adds a single literal to the query plan, regardless of length."""
    return F.split(F.lit(",".join(map(str, values or [0]))), ",").cast("array<double>")


def _redaction_tag(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def _fields(**source_fields: str) -> Callable[[Column], Column]:
    return lambda span: F.struct(
        *(span[old].alias(new) for new, old in source_fields.items())
    )


def _accepted_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    """Return the candidates classified as PII, sorted by start and then by descending length."""

    def is_pii(span: Column) -> Column:
        weight_tables = (
            ("shape", model.shape_weights),
            ("context", model.context_weights),
        )
        feature_terms = (
            F.zeroifnull(F.get(_array_literal(table), span[name]))
            for name, table in weight_tables
        )
        rule_weights = _array_literal(model.clue_weights)
        rule_terms = F.transform(
            rule_weights, lambda weight, bit: weight * F.getbit(span["clues"], bit)
        )
        rule_logit = F.aggregate(rule_terms, F.lit(0.0), lambda acc, x: acc + x)
        logit = F.when(span["clues"] > 0, rule_logit).otherwise(
            sum(feature_terms) + model.bias
        )
        return span["certain"] | (logit > _logit(threshold))

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], ~span["certain"], span.alias("span")
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(max_ends: Column, span: Column, index: Column) -> Column:
            return span["certain"] | (
                span["end"] > F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            )

        return let(
            running_max_ends(spans),
            lambda ends: F.filter(spans, lambda s, i: should_keep(ends, s, i)),
        )

    pii_spans = F.filter(_find_candidate_spans(text), is_pii)
    return let(
        F.sort_array(F.transform(pii_spans, with_sort_key))["span"], drop_nested_spans
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans with a matched-rule bitmask (`clues`) and hashed `shape`/`context`.

    Malformed spans of kinds marked `certain` are dropped.
    """

    def hash_feature(span: Column, feature: Column) -> Column:
        return F.pmod(F.hash(span["kind"], feature), F.lit(NUM_HASHED_FEATURES)) + 1

    def add_features(span: Column) -> Column:
        rule_matches = F.array(*(rule(span) for _, rule in reversed(_CLUES)))
        rule_mask = F.aggregate(
            rule_matches, F.lit(0), lambda acc, matched: 2 * acc + matched.cast("int")
        )
        words = F.split(
            F.regexp_replace(F.lower(span["before"]), r"\P{L}++\z", ""), r"\P{L}"
        )
        return (
            span.withField("clues", rule_mask)
            .withField("shape", hash_feature(span, span_shape(span)))
            .withField("context", hash_feature(span, F.element_at(words, -1)))
        )

    candidates = F.flatten(F.array(*(_find_matches(text, kind) for kind in KINDS)))
    return F.transform(
        F.filter(candidates, lambda s: s["well_formed"] | ~s["certain"]), add_features
    )


def _find_matches(text: Column, kind: SpanKind) -> Column:
    """Return the leftmost regex matches for `kind`, deriving offsets from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def get_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return running_sum(
                F.transform(
                    matches, lambda v, i: length_fn(F.get(gaps, i)) + length_fn(v)
                )
            )

        def to_span(end: Column, index: Column) -> Column:
            value = F.get(matches, index)
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end["chars"] - F.length(value)).alias("start"),
                end["chars"].alias("end"),
                (end["bytes"] - F.octet_length(value)).alias("byte_start"),
                end["bytes"].alias("byte_end"),
                F.lit(kind.certain).alias("certain"),
                kind.well_formed(value).alias("well_formed"),
                value.alias("value"),
                F.right(F.get(gaps, index), F.lit(CONTEXT_CHARACTERS)).alias("before"),
            )

        def pair_offsets(char_offset: Column, byte_offset: Column) -> Column:
            return F.struct(char_offset.alias("chars"), byte_offset.alias("bytes"))

        return F.transform(
            F.zip_with(
                get_end_offsets(F.length), get_end_offsets(F.octet_length), pair_offsets
            ),
            to_span,
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0, let(gaps, lambda bound: build_spans(matches, bound))
        )

    gaps = F.split(text, kind.pattern)
    spans = let(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_spans_if_matched
    )
    return F.coalesce(F.when(text.contains(kind.needs), spans), F.array())
