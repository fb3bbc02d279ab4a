"""Chat formatting with round-trip validation, using only DataFrame operations.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Rendered roles and texts contain no markers, and roles no line feeds; "&lt;", "&#10;" and "&amp;"
encode "<", a line feed and "&". Each turn is rendered unescaped, parsed and compared with its
source. On a mismatch, the escape level is raised until the turn round-trips. Ordinary text is
therefore left unchanged, and no text can close its own turn or inject another.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import cut, let, running_sum
from loadbay.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLES = ("assistant",)

# Replacements for each escape level. `unescape` exactly reverses the highest level.
_MARKER_ESCAPES = tuple(
    (marker, f"&lt;{marker[1:]}") for marker in (TURN_START, TURN_END)
)
_ESCAPE_LEVELS = ((), _MARKER_ESCAPES, (("&", "&amp;"), *_MARKER_ESCAPES))
_LINE_FEED_ESCAPE = ("\n", "&#10;")
_ENTITIES = (("&lt;", "<"), ("&#10;", "\n"), ("&amp;", "&"))

_TURN_SUFFIX = f"{TURN_END}\n"


def render_turns(turns: DataFrame) -> DataFrame:
    """Render each turn, returning `conv_id`, `turn`, `role`, `text`, `rendered` and `escape_level`.

    No shuffle is required, and any number of rendered turns can be concatenated.
    """
    role, text = F.col("role"), F.col("text")

    def try_render(level: int) -> Column:
        def check_round_trip(rendered: Column) -> Column:
            round_trips = parse(rendered).eqNullSafe(F.array(F.struct(role, text)))
            result = F.struct(
                rendered.alias("rendered"), F.lit(level).alias("escape_level")
            )
            return F.when(round_trips, result)

        return let(_render(role, text, level), check_round_trip)

    normalised = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    first_valid = F.coalesce(*map(try_render, range(len(_ESCAPE_LEVELS))))
    return normalised.select("*", F.inline(F.array(first_valid)))


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with `text`, `loss_mask` and `n_escaped_turns`.

    The mask lists the UTF-8 byte spans of messages from `trained_roles`. The full text is parsed
    again and must match its source turns. Each conversation is a single part (one row, built by one
    task) unless `turns_per_part` is set, which splits it at multiples of that turn number.

    Turns are sorted by `turn` (nulls last), then role and text; duplicates are kept. Null roles and
    texts are treated as empty, and rows with a null `conv_id` form one conversation. Text is never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    part = (
        F.lit(0) if turns_per_part is None else F.floor(F.col("turn") / turns_per_part)
    )
    turn_struct = F.struct(F.isnull("turn"), "turn", "role", "text", "escape_level")
    parts = (
        render_turns(turns)
        .groupBy("conv_id", part.cast("long").alias("part"))
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
    )
    formatted = let(
        F.transform("turns", _render_at_stored_level),
        partial(_join_turns, list(trained_roles)),
    )
    return parts.select("conv_id", "part", F.inline(F.array(formatted)))


def parse(text: Column) -> Column:
    """Parse text into an array of (`role`, `text`) structs, or null if it is malformed."""

    def parse_turn(segment: Column) -> Column:
        def parse_body(body: Column) -> Column:
            newline_pos = F.instr(body, "\n")
            role = F.left(body, newline_pos - 1)
            content = F.substr(body, newline_pos + 1)
            is_well_formed = (F.concat(body, F.lit(_TURN_SUFFIX)) == segment) & (
                newline_pos > 0
            )
            turn = F.struct(
                unescape(role).alias("role"), unescape(content).alias("text")
            )
            return F.when(is_well_formed, turn)

        return let(F.substring_index(segment, TURN_END, 1), parse_body)

    def parse_segments(segments: Column) -> Column:
        turns = F.transform(F.slice(segments, 2, F.size(segments)), parse_turn)
        validated = let(
            turns,
            lambda parsed: F.when(F.forall(parsed, lambda t: t.isNotNull()), parsed),
        )
        return F.when(segments[0] == "", validated)

    return let(F.split(text, rf"\Q{TURN_START}\E"), parse_segments)


def unescape(text: Column) -> Column:
    """Decode the escape sequences in a rendered role or text."""
    return _replace_all(text, _ENTITIES)


def extract_masked_texts(text: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(data: Column) -> Column:
        return F.transform(
            loss_mask, lambda span: unescape(cut(data, span["start"], span["end"]))
        )

    return let(text.cast("binary"), extract_spans)


def _render(role: Column, text: Column, level: int) -> Column:
    escapes = _ESCAPE_LEVELS[level]
    role = _replace_all(role, (*escapes, _LINE_FEED_ESCAPE) if level else ())
    return F.concat(
        F.lit(TURN_START),
        role,
        F.lit("\n"),
        _replace_all(text, escapes),
        F.lit(_TURN_SUFFIX),
    )


def _render_at_stored_level(turn: Column) -> Column:
    """Re-render a turn at its stored escape level to avoid shuffling two copies of each text."""
    renderings = [
        _render(turn["role"], turn["text"], level)
        for level in range(len(_ESCAPE_LEVELS))
    ]
    return F.elt(turn["escape_level"] + 1, *renderings)


def _join_turns(trained_roles: list[str], rendered: Column) -> Column:
    turns = F.col("turns")
    source_turns = F.transform(turns, lambda turn: F.struct(turn["role"], turn["text"]))
    mismatch_error = F.raise_error(
        "a formatted conversation does not read back as its turns"
    )

    def build_loss_span(end: Column, index: Column) -> Column:
        turn = F.get(rendered, index)
        start = (
            end
            - F.octet_length(turn)
            + F.octet_length(F.substring_index(turn, "\n", 1))
            + 1
        )
        span = F.struct(start.alias("start"), (end - len(_TURN_SUFFIX)).alias("end"))
        return F.when(F.get(turns, index)["role"].isin(trained_roles), span)

    def assert_round_trip(text: Column) -> Column:
        return F.when(parse(text).eqNullSafe(source_turns), text).otherwise(
            mismatch_error
        )

    end_offsets = running_sum(F.transform(rendered, lambda turn: F.octet_length(turn)))
    return F.struct(
        let(F.array_join(rendered, ""), assert_round_trip).alias("text"),
        F.array_compact(F.transform(end_offsets, build_loss_span)).alias("loss_mask"),
        F.size(F.filter(turns, lambda turn: turn["escape_level"] > 0)).alias(
            "n_escaped_turns"
        ),
    )


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
