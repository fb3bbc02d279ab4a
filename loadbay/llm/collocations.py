"""Collocation mining: find frequent phrases whose parts co-occur far more often than by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import checkpoint
from loadbay.llm.setm import frequent_phrases
from loadbay.operators.grouping import first_by, aggregate_by_key
from loadbay.operators.joins import skew_join
from loadbay.operators.ordering import with_rank

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top: int | None = 2000,
    cover_percent: int = 100,
) -> DataFrame:
    """Return the `top` collocations for each language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`. Candidates have
    2 to `max_words` words and a count `a` of at least `min_count`; `n` is the language's total word
    count. Each split into left and right parts, with counts `l` and `r`, scores exactly
    floor(1000 a n / (l r)). The lowest-scoring split is used, with ties going to the first. A
    candidate is dropped if a longer one containing it has at least `cover_percent` percent of its
    count. Phrases are ranked by descending score, then descending `a`, then byte order.

    Null and empty texts have no words, long texts are not truncated, and duplicate rows all count.
    A null or missing `lang` defaults to "und". IDs and other columns are ignored, and empty input
    produces empty output.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "a collocation occurs at least once and has at least two words"
        )
    phrase_counts, totals = frequent_phrases(documents, min_count, max_words)
    candidates = phrase_counts.where("n_words > 1").selectExpr(
        *_PHRASE_KEY, "n_words", "count AS a", "split(phrase, ' ') AS words"
    )
    scored = checkpoint(
        _score_weakest_splits(
            _drop_subsumed_phrases(candidates, cover_percent), phrase_counts, totals
        )
    )
    with_sort_keys = scored.selectExpr("*", "-score AS by_score", "-a AS by_count")
    ranked = with_rank(
        with_sort_keys, "rank", ["lang"], ["by_score", "by_count", "phrase"], ["phrase"]
    )
    result = ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return result if top is None else result.where(F.col("rank") <= top)


def _subphrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _drop_subsumed_phrases(candidates: DataFrame, cover_percent: int) -> DataFrame:
    """Drop phrases contained in a longer one with at least `cover_percent` percent of their count.

    Extending a phrase never increases its count, so only one-word extensions need checking.
    """
    subphrase_expr = f"explode(array({_subphrase('1', 'n_words - 1')}, {_subphrase('2', 'n_words')})) AS phrase"
    subphrases = candidates.where("n_words > 2").selectExpr("lang", subphrase_expr, "a")
    cover_counts = aggregate_by_key(subphrases, _PHRASE_KEY, "max(a) AS cover")
    is_subsumed = f"100 * cover >= {cover_percent} * a"
    return candidates.join(cover_counts, _PHRASE_KEY, "left").where(
        f"({is_subsumed}) IS NOT TRUE"
    )


def _score_weakest_splits(
    candidates: DataFrame, phrase_counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute `l`, `r`, `n` and `score` for each candidate's lowest-scoring split.

    Every subphrase of a frequent phrase is also frequent, so it appears in `phrase_counts`.
    """
    sides_expr = f"array({_subphrase('1', 'cut')}, {_subphrase('cut + 1', 'n_words')})"
    parts = checkpoint(
        candidates.selectExpr(
            "*", "explode(sequence(1, n_words - 1)) AS cut"
        ).selectExpr(
            *_PHRASE_KEY, "a", "cut", f"posexplode({sides_expr}) AS (side, part)"
        )
    )
    part_counts = phrase_counts.selectExpr("lang", "phrase AS part", "count")
    splits = aggregate_by_key(
        skew_join(parts, part_counts, ["lang", "part"], ["phrase"], "inner"),
        [*_PHRASE_KEY, "a", "cut"],
        "max(count) FILTER (WHERE side = 0) AS l",
        "max(count) FILTER (WHERE side = 1) AS r",
    )
    score_expr = (
        "(1000 * CAST(a AS DECIMAL(19)) * n) DIV (CAST(l AS DECIMAL(19)) * r) AS score"
    )
    with_totals = skew_join(
        splits, totals, ["lang"], ["phrase"], "inner", keyed_like=parts
    )
    output_columns = ["a", "l", "r", "n", "score"]
    return first_by(
        with_totals.selectExpr("*", score_expr),
        _PHRASE_KEY,
        "struct(score, cut)",
        output_columns,
    )
