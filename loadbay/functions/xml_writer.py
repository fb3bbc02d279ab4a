"""Build XML columns in the carrier service's format: no whitespace, nulls as empty elements."""

from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import quoted

# Predefined XML entities; the ampersand must come first to avoid double-escaping the others.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}


def escape_xml(value: str) -> str:
    """Build a SQL expression that replaces XML special characters with named entities."""
    for character, entity in ENTITIES.items():
        value = f"replace({value}, {quoted(character)}, '{entity}')"
    return value


def field_elements(**values: str) -> Column:
    """Build one element per keyword argument, in order, containing its SQL expression's value."""
    # Unlike cast, try_cast never formats decimals in scientific notation, regardless of ANSI mode.
    parts = (
        f"'<{tag}>', {escape_xml(f'try_cast({value} AS STRING)')}, '</{tag}>'"
        for tag, value in values.items()
    )
    return F.expr(f"concat_ws('', {', '.join(parts)})")


def repeated_elements(tag: str, texts: str) -> Column:
    """Build an array with one `tag` element for each string in the `texts` array."""
    return F.expr(
        f"transform({texts}, text -> concat('<{tag}>', {escape_xml('text')}, '</{tag}>'))"
    )


def literal_elements(**texts: str) -> Column:
    """Build one element per keyword argument, in order, containing its literal text."""
    return F.lit(
        "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in texts.items())
    )


def element(tag: str, *children: Column | str) -> Column:
    """Wrap XML string or array columns in a `tag` element, skipping null children."""
    return F.concat_ws("", F.lit(f"<{tag}>"), *children, F.lit(f"</{tag}>"))
