"""SQL expression builders for validating and formatting strings."""

from collections.abc import Iterable, Mapping
from string import Formatter

from loadbay import codes

DECIMAL_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether `value` is one of the given strings."""
    return f"{value} IN ({', '.join(map(quoted, choices))})"


def map_value(
    value: str, mapping: Mapping[str | int, str | int], otherwise: str = "NULL"
) -> str:
    """Look up `value` in `mapping`, falling back to the `otherwise` expression."""

    def to_literal(constant: str | int) -> str:
        return quoted(constant) if isinstance(constant, str) else str(constant)

    cases = " ".join(
        f"WHEN {to_literal(k)} THEN {to_literal(v)}" for k, v in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {otherwise} END"


def is_decimal(value: str) -> str:
    """Check whether `value` is numeric. Sign, point, exponent and space padding are optional."""
    return f"{value} RLIKE {quoted(DECIMAL_PATTERN)}"


def parse_digits(value: str, max_digits: int) -> str:
    """Parse a string of 1 to `max_digits` ASCII digits as a bigint; return null otherwise."""
    pattern = quoted(rf"^[0-9]{{1,{max_digits}}}\z")
    return f"IF({value} RLIKE {pattern}, try_cast({value} AS BIGINT), NULL)"


def site_code(value: str) -> str:
    """Map a packing site to the site whose ship via rules apply to its cartons."""
    return f"IF({is_in(value, codes.SITES_WITH_CUSTOM_RULES)}, {value}, '{codes.DEFAULT_SITE}')"


def encode_folder_name(value: str) -> str:
    """URL-encode `value` as a unique folder name; truncate long names and append a hash."""
    encoded = f"url_encode({value})"
    truncated = f"left({encoded}, 64) || '~' || sha2({value}, 256)"
    return f"coalesce(IF(length({encoded}) <= 64, {encoded}, {truncated}), '~none')"


def render_template(template: str, **values: str) -> str:
    """Replace each `{name}` with `values[name]` or the column `name`; nulls render as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(quoted(literal))
        if name:
            parts.append(f"CAST({values.get(name, name)} AS STRING)")
    return f"concat_ws('', {', '.join(parts)})"
