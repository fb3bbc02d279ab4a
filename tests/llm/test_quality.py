import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadbay.llm import kneser_ney
from loadbay.llm.corpus import texts
from loadbay.llm.kneser_ney import PartitionConfig
from loadbay.llm.quality import HEDGE, ORDER, assess_quality, drop_low_quality
from loadbay.llm.queries import quality_rules
from loadbay.llm.words import TEXT_METRICS
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text

SCORE_COLUMNS = ("bits_per_word", "unigram_bits")


def brute_force_metrics(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def extract_ngrams(text, order):
    words = [None] * (order - 1) + (text or "").encode().split() + [None]
    return list(zip(*(words[offset:] for offset in range(order))))


def brute_force_counts(sequences, order):
    """Count n-grams, unigrams first: raw counts at the top order, continuation counts below it."""
    levels = [
        Counter(ngram for text in sequences for ngram in extract_ngrams(text, order))
    ]
    while len(levels) < order:
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))
    return levels


def plain_discounts(counts):
    n = Counter(counts.values())
    if all(n[k] for k in (1, 2, 3, 4)):
        ratio = n[1] / (n[1] + 2 * n[2])
        if (
            min(discounts := [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)])
            > 0
        ):
            return [0, *discounts]
    return [0, 0.5, 1, 1.5]


def brute_force_scores(train_rows, eval_rows, order, unigram_weight=0):
    """Yield full-model and unigram bits per word, using reference Kneser-Ney on the raw words.

    Scoring is leave-one-out: the counts are recomputed without the text being scored.
    """

    def normalise_whitespace(text):
        return b" ".join((text or "").encode().split()).decode()

    distinct_texts = {normalise_whitespace(row[1]) for row in train_rows}
    full_counts = brute_force_counts(distinct_texts, order)
    discounts = list(map(plain_discounts, full_counts))
    for text in (normalise_whitespace(row[1]) for row in eval_rows):
        levels, counts_by_context = brute_force_counts(
            distinct_texts - {text}, order
        ), defaultdict(list)
        for ngram, count in (entry for level in levels for entry in level.items()):
            counts_by_context[ngram[:-1]].append(count)
        bits = np.zeros(2)
        for ngram in extract_ngrams(text, order):
            prob, probs = 1 / (len(full_counts[0]) + 1), []
            for k, (level, discount) in enumerate(zip(levels, discounts)):
                ngram_count, context_counts = (
                    level[ngram[-k - 1 :]],
                    counts_by_context[ngram[-k - 1 : -1]],
                )
                backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
                if context_counts:
                    prob = (
                        ngram_count
                        - discount[min(ngram_count, 3)]
                        + backoff_mass * prob
                    ) / sum(context_counts)
                probs.append(prob)
            bits -= np.log2(
                [probs[0], (1 - unigram_weight) * prob + unigram_weight * probs[0]]
            )
        word_count = sum(
            bool(word.strip(string.punctuation)) for word in text.split(" ")
        )
        yield bits[-1] / (word_count + 1), bits[0] / (word_count + 1)


def brute_force_verdicts(rows):
    scores = list(brute_force_scores(rows, rows, ORDER, HEDGE))
    passing = {
        (*row[1:], *score)
        for row, score in zip(rows, scores)
        if not brute_force_metrics(row[1])[-1]
    }
    for (doc_id, text, lang), (bits, unigram_bits) in zip(rows, scores):
        baseline_scores = [
            score
            for _, row_lang, *score in passing
            if row_lang == lang and score[0] >= score[1] / 2
        ]
        medians, quartiles = np.percentile(
            np.round(baseline_scores, 2), [50, 75], axis=0
        )
        deviation, unigram_deviation = ([bits, unigram_bits] - medians) / np.maximum(
            4 * (quartiles - medians), 1.5
        )
        is_inlier = deviation <= 1 and (deviation >= -1 or abs(unigram_deviation) <= 1)
        yield doc_id, is_inlier and not brute_force_metrics(text)[-1]


def test_sample_corpus_metrics_match_brute_force(spark, corpus_dir, corpus):
    actual = collect_multiset(
        quality_rules(spark, corpus_dir), "doc_id", *TEXT_METRICS, "base_failed"
    )
    assert actual == Counter(
        (doc_id, *brute_force_metrics(text)) for doc_id, text, _ in corpus
    )


def test_filter_decisions_agree_with_held_out_labels(spark, data_dir):
    labels = pq.read_table(data_dir / "sf0.1/labels.parquet").to_pydict()
    quality_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    labeled_rows = [
        r
        for r in quality_rules(spark, f"{data_dir}/sf0.1").collect()
        if r.doc_id in quality_by_id
    ]
    assert (
        np.mean(
            [
                r.kept
                for r in labeled_rows
                if quality_by_id[r.doc_id] and not r.base_failed
            ]
        )
        >= 0.99
    )
    assert (
        np.mean([r.base_failed for r in labeled_rows if not quality_by_id[r.doc_id]])
        < 0.6
    )
    assert (
        np.mean([not r.kept for r in labeled_rows if not quality_by_id[r.doc_id]])
        >= 0.9
    )


def test_edge_cases_and_long_texts(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c a b c\n \na\n \na\n#<|>"),
        (2, generate_text(1, 200_000, 4000)),
    ]
    rows += [
        (3, " ".join(map(str, range(49)))),
        (4, " ".join(map(str, range(50))), "xx"),
    ]
    result_df = assess_quality(documents(rows))
    expected = Counter(
        (doc_id, *brute_force_metrics(text)) for doc_id, text, *_ in rows
    )
    assert (
        collect_multiset(result_df, "doc_id", *TEXT_METRICS, "base_failed") == expected
    )
    assert collect_multiset(result_df, "doc_id", "kept") == Counter(
        (row[0], row[0] in (2, 4)) for row in rows
    )


@pytest.mark.parametrize(
    ("order", "layout"), [(1, PartitionConfig()), (3, PartitionConfig(3000, 2, 3, 1))]
)
def test_scores_match_brute_force_regardless_of_partitioning(documents, order, layout):
    rows = [(n, generate_text(n % 45, 60, 40)) for n in range(50)] + [
        (50, None),
        (51, "a a a a | a"),
    ]
    scores_df = kneser_ney.score_leave_one_out(
        texts(documents(rows)), order, layout
    ).sort("doc_id")
    expected = list(brute_force_scores(rows, rows, order))
    assert np.allclose(scores_df.select(*SCORE_COLUMNS).collect(), expected, rtol=1e-9)


def test_pretrained_model_matches_brute_force_on_unseen_texts(documents):
    train_rows = [(n, generate_text(n, 60)) for n in range(50)]
    unseen_rows = [(0, generate_text(99, 40)), (1, "never seen before"), (2, None)]
    model = kneser_ney.train(
        texts(documents(train_rows)), 3, PartitionConfig(block_bytes=3000)
    )
    scores_df = kneser_ney.score(model, texts(documents(unseen_rows))).sort("doc_id")
    expected = list(brute_force_scores(train_rows, unseen_rows, 3))
    assert np.allclose(scores_df.select(*SCORE_COLUMNS).collect(), expected, rtol=1e-9)


def test_large_vocabulary_is_counted_without_collisions(documents):
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(1000))) for n in range(300)]
    assert kneser_ney.train(texts(documents(rows)), 1).tallies[0].seen == [
        300_000,
        0,
        0,
        0,
        1,
    ]


def test_filter_decisions_match_brute_force_with_and_without_duplicates(documents):
    rows = [(n, generate_text(n, 40 + n, 2000), "xx") for n in range(70)]
    # Synthetic data: noise, high-frequency word filler, and near-duplicates of good and bad texts.
    noise = " ".join(f"q{k}#" for k in range(60))
    rows += [(70, noise.upper(), "xx"), (71, generate_text(71, 60, 12), "xx")]
    rows += [(72 + n, f"{(noise, rows[60][1])[n % 2]} {n}", "xx") for n in range(20)]
    expected = dict(brute_force_verdicts(rows))
    assert [expected[n] for n in (60, 70, 71, 72, 73)] == [
        True,
        False,
        False,
        False,
        True,
    ]
    duplicates = [
        (n, text.replace(" ", "\t"), lang) for n, text, lang in rows[55:75] * 3
    ]
    for input_rows in (rows, rows + duplicates):
        result_df = assess_quality(documents(input_rows).drop("lang"))
        assert collect_multiset(result_df, "doc_id", "kept") == Counter(
            (n, expected[n]) for n, *_ in input_rows
        )


def test_applies_upper_and_lower_thresholds_per_language(documents):
    small_vocab = [(n, generate_text(n, 120, 200), "plain") for n in range(400)]
    large_vocab = [
        (n, generate_text(n, 120, 6000).upper(), "rich") for n in range(400, 800)
    ]
    # Deliberately bad rows: a text with the wrong language label, and many texts from one template.
    mislabeled = [(800, generate_text(800, 120, 6000).upper(), "plain")]
    template = " ".join(f"field{n}" for n in range(100))
    boilerplate = [(n, f"{template} {n}", "rich") for n in range(801, 880)]
    input_df = documents(
        small_vocab
        + large_vocab
        + mislabeled
        + boilerplate
        + EDGE_CASE_ROWS
        + small_vocab[:1]
    )
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text", "lang") == Counter(
        small_vocab + large_vocab + small_vocab[:1]
    )


@pytest.mark.parametrize("near", [False, True])
@pytest.mark.parametrize("lang", ["large", "small"])
def test_perplexity_thresholds_are_stable_under_heavy_duplication(
    documents, lang, near
):
    clean = [(n, generate_text(n, 120, 3000), "large") for n in range(540)]
    clean += [
        (n, generate_text(n, 120, 3000).upper(), "small") for n in range(540, 600)
    ]
    # Synthetic data: noise that passes the heuristic rules, and modified duplicates of one text.
    noise = [
        (n, " ".join(f"q{n}.{k}#" for k in range(120)), row_lang)
        for n, row_lang in [(600, "large"), (601, "small")]
    ]
    text = next(text for _, text, row_lang in clean if row_lang == lang)
    duplicates = [
        (1000 + n, text + (f" v{n}" if near else " " * n), lang) for n in range(301)
    ]
    before = {
        row.doc_id: row for row in assess_quality(documents(clean + noise)).collect()
    }
    after = (
        assess_quality(documents(clean + noise + duplicates)).sort("doc_id").collect()
    )
    assert [row.doc_id for row in after] == [
        row[0] for row in clean + noise + duplicates
    ]
    for row, (doc_id, *_) in zip(after, clean + noise):
        assert abs(math.log2(row.max_perplexity / before[doc_id].max_perplexity)) < 1
        assert row.kept == (doc_id < 600)
    assert all(row.kept for row in after[602:])


def test_unseen_duplicates_count_once_with_pretrained_model(documents):
    model = kneser_ney.train(
        texts(documents([(n, generate_text(n, 120)) for n in range(50)])), ORDER
    )
    rows = [(n, generate_text(n, 120)) for n in range(50, 60)]
    duplicates = [(100 + n, rows[0][1].replace(" ", "\n", n)) for n in range(30)]
    without_duplicates, with_duplicates = (
        set(
            collect_multiset(
                assess_quality(documents(input_rows), model), "max_perplexity"
            )
        )
        for input_rows in (rows, rows + duplicates)
    )
    assert without_duplicates == with_duplicates


def test_keeps_all_rows_when_language_has_only_duplicates(documents):
    result_df = assess_quality(
        documents([(n, generate_text(1, 120, 3000)) for n in range(50)])
    )
    assert collect_multiset(result_df, "kept") == {(True,): 50}


def test_empty_table(documents):
    assert assess_quality(documents([])).collect() == []
