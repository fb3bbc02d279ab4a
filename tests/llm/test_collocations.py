import re
from collections import Counter, defaultdict

from loadbay.llm import collocations
from loadbay.llm.collocations import mine_collocations
from loadbay.llm.queries import phrase_collocations
from loadbay.llm.setm import frequent_phrases
from loadbay.operators.hot_keys import HOT_KEY_ROWS
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, by_sql, generate_text


def brute_force_counts(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, *lang in rows:
        lowercased = (text or "").encode().lower().decode()
        for words in (
            re.findall("[^ \t]+", segment)
            for segment in re.split("[.,;:!?\n-\r]", lowercased)
        ):
            for length in range(1, max_words + 1):
                phrases = zip(*(words[offset:] for offset in range(length)))
                counts["und" if lang in ([], [None]) else lang[0]].update(phrases)
    return counts


def brute_force(rows, min_count, max_words=5, top=None, cover_percent=100):
    expected = Counter()
    for lang, counts in brute_force_counts(rows, max_words).items():
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= min_count
        }
        covered = {
            superphrase[start:end]
            for superphrase in candidates
            for start in range(len(superphrase))
            for end in range(start + 2, len(superphrase) + (start > 0))
            if 100 * counts[superphrase]
            >= cover_percent * counts[superphrase[start:end]]
        }
        scored = []
        for phrase in candidates - covered:
            splits = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            splits = [
                (
                    *pair,
                    total_words,
                    1000 * counts[phrase] * total_words // (pair[0] * pair[1]),
                )
                for pair in splits
            ]
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *min(splits, key=lambda split: split[-1]),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected.update((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))
    return expected


def test_sample_corpus_matches_sql(spark, data_dir):
    corpus_path = str(data_dir / "sf0.1")
    result = collect_multiset(phrase_collocations(spark, corpus_path))
    assert len(result) > 1000 and result == by_sql(
        "phrase_collocations", corpus_path, "documents"
    )


def test_edge_case_and_long_rows_match_brute_force(documents):
    rows = [
        *EDGE_CASE_ROWS,
        *EDGE_CASE_ROWS,
        (1, "a a a a a a a.a\ra", "xx"),
        (2, generate_text(1, 100_000, 4000), ""),
    ]
    rows += [
        (
            3,
            "New York, NEW\tyork city! É b É b é B\vnew york city:\x1cx y \x1cx y",
            None,
        )
    ]
    assert collect_multiset(
        mine_collocations(documents(rows), 2, top=None)
    ) == brute_force(rows, 2)


def test_custom_limits_with_skewed_language_and_word_keys(documents, configure):
    configure(HOT_KEY_ROWS, 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (n, generate_text(n, 200, 12), "big" if n % 9 else "small") for n in range(90)
    ]
    options = {"min_count": 4, "max_words": 6, "top": 300, "cover_percent": 40}
    assert collect_multiset(
        mine_collocations(documents(rows), **options)
    ) == brute_force(rows, **options)


def test_counts_match_with_small_blocks_and_no_lang_column(documents):
    rows = [(n, generate_text(n, 50, 30).replace(" goba ", ". ")) for n in range(60)]
    phrases_df, totals_df = frequent_phrases(
        documents(rows).drop("lang"), 3, 4, block_bytes=700
    )
    counts = brute_force_counts(rows, 4)["und"]
    assert collect_multiset(phrases_df, "phrase", "n_words", "count") == Counter(
        (" ".join(phrase), len(phrase), count)
        for phrase, count in counts.items()
        if count >= 3
    )
    assert collect_multiset(totals_df) == {
        ("und", sum(len(text.split()) for _, text in rows)): 1
    }


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14
    total_words = 3 * 10**15 - 1
    counts = [
        ("en", "x y", phrase_count, 2),
        ("en", "x", left_count, 1),
        ("en", "y", right_count, 1),
    ]
    tables = (
        spark.createDataFrame(
            counts, "lang string, phrase string, count long, n_words int"
        ),
        spark.createDataFrame([("en", total_words)], "lang string, n long"),
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: tables)
    assert collect_multiset(mine_collocations(None), "score") == {(9999,): 1}


def test_empty_table(documents):
    assert mine_collocations(documents([])).collect() == []
