"""Quality filtering with two heuristic rules and per-language n-gram perplexity thresholds.

Under a language model trained on the corpus, unusually high perplexity for a language indicates
noise, such as random symbols, menus or text in another language. Unusually low perplexity
indicates filler or templated text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm import kneser_ney
from loadbay.llm.corpus import checkpoint, drop_rows, language_column, row_key, texts
from loadbay.llm.words import TEXT_METRICS
from loadbay.operators.grouping import aggregate_by_key
from loadbay.operators.joins import skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ORDER = 2

# Fixed unigram interpolation weight, which clusters of near-duplicates cannot reduce.
HEDGE = 0.2

# Maps each score column to the column holding its lower and upper thresholds.
_BAND_COLUMNS = {"bits_per_word": "band", "unigram_bits": "word_band"}


@dataclass(frozen=True)
class PerplexityBand:
    """Settings for deriving a language's thresholds from its documents' bits per word.

    The thresholds are the median plus or minus a margin: `spreads` times the distance from the
    median to the third quartile, and at least `min_margin` bits. To keep any number of duplicates
    from skewing them, texts that differ only in whitespace count once. Memorised texts, such as
    clusters of near-duplicates, are excluded unless the language has no other texts. A text is
    considered memorised if its bits per word are below `by_heart` times its unigram score.
    """

    spreads: float = 4.0
    min_margin: float = 1.5
    by_heart: float = 0.5


def assess_quality(
    documents: DataFrame,
    model: kneser_ney.KneserNey | None = None,
    band: PerplexityBand = PerplexityBand(),
    order: int = ORDER,
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `perplexity`, thresholds, filter flags and `row_key`.

    `base_failed` flags texts with fewer than 50 words, or with over half their words in repeated
    trigrams. The remaining texts determine the thresholds for their `lang` and are `kept` if they
    fall within them. Low perplexity may only mean that other documents share a text's passages,
    which is left to deduplication. Texts below the lower threshold are therefore rechecked using
    the unigram score alone, which is robust to duplicates.

    If `model` is omitted, each text is scored by a leave-one-out model of the given `order` that
    counts every other distinct text once, so duplicating a document does not change any flag.

    Null and empty texts have no words and fail. Rows with a null or missing `lang` are treated as
    one language. Thresholds are null if all texts in a language fail. Null ids and duplicate rows
    are scored and returned like any other row, and long texts are not truncated. Other columns are
    ignored. Empty input produces empty output.
    """
    language = language_column(documents)
    texts_df = texts(documents, row_key(language), language)
    if model is None:
        scored_df = kneser_ney.score_leave_one_out(texts_df, order, hedge=HEDGE)
    else:
        scored_df = kneser_ney.score(model, texts_df, hedge=HEDGE)
    fails_base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scored_df = scored_df.withColumn("base_failed", F.expr(fails_base_rules))
    is_within_band = """bits_per_word <= band.highest AND (bits_per_word >= band.lowest
        OR unigram_bits BETWEEN word_band.lowest AND word_band.highest)"""
    return skew_join(
        scored_df, checkpoint(_compute_bands(scored_df, band)), ["lang"], ["row_key"]
    ).selectExpr(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        f"NOT base_failed AND {is_within_band} AS kept",
        "pow(2, bits_per_word) AS perplexity",
        "pow(2, band.lowest) AS min_perplexity",
        "pow(2, band.highest) AS max_perplexity",
        "row_key",
    )


def drop_low_quality(documents: DataFrame) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns."""
    rejected_df = assess_quality(documents).where("NOT kept")
    return drop_rows(documents, rejected_df, language_column(documents))


def _compute_bands(scored_df: DataFrame, band: PerplexityBand) -> DataFrame:
    """Compute per-language thresholds from exact quartiles over distinct texts.

    Scores are rounded to bound the number of distinct values held per language.
    """

    def build_quartiles_expr(score_col: str) -> str:
        percentiles = f"percentile(round({score_col}, 2), array(0.5, 0.75))"
        not_memorised = f"bits_per_word >= {band.by_heart} * unigram_bits"
        return f"coalesce({percentiles} FILTER (WHERE {not_memorised}), {percentiles}) AS {_BAND_COLUMNS[score_col]}"

    def build_thresholds_expr(name: str) -> str:
        margin = (
            f"greatest({band.spreads} * ({name}[1] - {name}[0]), {band.min_margin})"
        )
        return f"struct({name}[0] - {margin} AS lowest, {name}[0] + {margin} AS highest) AS {name}"

    score_exprs = (f"min({score_col}) AS {score_col}" for score_col in _BAND_COLUMNS)
    distinct_df = aggregate_by_key(
        scored_df.where("NOT base_failed"), ["lang", "digest"], *score_exprs
    )
    quartiles_df = aggregate_by_key(
        distinct_df, ["lang"], *map(build_quartiles_expr, _BAND_COLUMNS)
    )
    return quartiles_df.selectExpr(
        "lang", *map(build_thresholds_expr, _BAND_COLUMNS.values())
    )
