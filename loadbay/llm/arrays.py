"""Array and span expressions that scale near-linearly with document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if a lambda in `body` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers in O(log n) steps."""

    def scan_step(acc: Column, offset: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), offset), F.slice(acc, 1, F.size(acc) - offset)
        )
        return F.zip_with(acc, shifted, combine)

    powers = F.expr(f"array({', '.join(str(2**exponent) for exponent in range(31))})")
    return let(
        values,
        lambda v: F.aggregate(F.filter(powers, lambda p: p < F.size(v)), v, scan_step),
    )


def running_sum(values: Column) -> Column:
    """Compute the inclusive prefix sum of an array."""
    return prefix_scan(values, lambda left, right: left + right)


def running_max_ends(spans: Column) -> Column:
    """Compute the inclusive running maximum of `end` over spans sorted by `start`."""
    return prefix_scan(spans["end"], lambda left, right: F.greatest(left, right))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent sorted spans, taking other fields from each group's first."""

    def merge(spans: Column, max_ends: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i + 1)["start"] > F.get(max_ends, i), F.lit(True)
            )

        first_spans = F.filter(spans, lambda _, i: has_gap_after(i - 1))
        merged_ends = F.filter(max_ends, lambda _, i: has_gap_after(i))
        return F.zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(
        spans,
        lambda bound: let(running_max_ends(bound), lambda ends: merge(bound, ends)),
    )


def cut(data: Column, start: Column, end: Column) -> Column:
    """Return the byte range [start, end) as a string."""
    return F.substring(data, start + 1, end - start).cast("string")


def replace_spans(
    text: Column, spans: Column, replacer: Callable[[Column], Column]
) -> Column:
    """Replace each byte span in `text` with `replacer(span)`. Spans must be sorted and disjoint."""

    def splice(data: Column, spans: Column) -> Column:
        def prev_end(index: Column) -> Column:
            return F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))

        parts = F.transform(
            spans,
            lambda span, i: F.concat(
                cut(data, prev_end(i), span["start"]), replacer(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""), cut(data, prev_end(F.size(spans)), F.length(data))
        )

    return let(
        text.cast("binary"), lambda data: let(spans, lambda bound: splice(data, bound))
    )
