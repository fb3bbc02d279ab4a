"""Extract declared fields from a column of XML documents.

This is the only place where Python processes individual rows. Spark's `from_xml` accepts any root
element, ignores trailing content and matches names case-insensitively, while `xpath` fails the job
on the first malformed document. Ship notice validation depends on exactly those checks, so Arrow
batches are parsed with the standard library instead. The parser only extracts text; all rules on
that text are Spark expressions.

A layout maps each output field to a path such as "Quantity/ShippedQty" (the element's trimmed
text), a `FirstElement` (a struct) or an `AllElements` (an array of structs). Each path step selects
the first child with that name, ignoring namespaces; a "**Name" step searches at any depth.
"""

import sys
from collections.abc import Callable, Mapping
from operator import methodcaller
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = " \t\r\n"

# Convert results to Arrow in small batches to limit the number of live Python objects.
DOCUMENT_BATCH_SIZE = 128

Layout = Mapping[str, "str | First | Each"]


class FirstElement(NamedTuple):
    """Field spec that reads the first element at a path as a struct, or null if there is none."""

    path: str
    layout: Layout


class AllElements(NamedTuple):
    """Field spec that reads all elements matching the last step of a path, in document order."""

    path: str
    layout: Layout


def with_xml_fields(df: DataFrame, column: str, layout: Layout) -> DataFrame:
    """Add the layout's fields and a `well_formed` flag; treat malformed documents as empty."""
    schema = _struct_type(layout).add("well_formed", BooleanType())
    arrow_type = to_arrow_type(schema)
    readers = [_make_field_reader(field) for field in layout.values()]

    def read_fields(document: pa.StringScalar) -> tuple:
        wrapper = _parse(document)
        return (*[reader(wrapper) for reader in readers], len(wrapper) == 1)

    @F.arrow_udf(schema)
    def xml_fields(documents: pa.Array) -> pa.Array:
        offsets = range(0, max(len(documents), 1), DOCUMENT_BATCH_SIZE)
        batches = (documents.slice(offset, DOCUMENT_BATCH_SIZE) for offset in offsets)
        return pa.concat_arrays(
            [pa.array(list(map(read_fields, b)), arrow_type) for b in batches]
        )

    # The generator blocks predicate pushdown on the fields, which would run the parser twice.
    return df.select("*", F.inline(F.array(xml_fields(column))))


def _parse(document: pa.StringScalar) -> Element:
    """Return a wrapper element containing the document's root, or no children if malformed."""
    wrapper = Element("")
    try:
        text = document.as_py() or ""
        wrapper.append(fromstring(text))
    except (ParseError, UnicodeDecodeError):
        return wrapper
    if "xmlns" in text:
        for node in wrapper.iter():
            node.tag = node.tag.rpartition("}")[2]
    return wrapper


def _make_finder(steps: list[str]) -> Callable[[Element], Element | None]:
    def find_nested(node: Element) -> Element | None:
        for step in steps:
            node = node.find(step)
            if node is None:
                break
        return node

    return methodcaller("find", *steps) if len(steps) == 1 else find_nested


def _make_field_reader(
    field: str | FirstElement | AllElements,
) -> Callable[[Element], object]:
    path = field if isinstance(field, str) else field.path
    steps = [step.replace("**", ".//") for step in path.split("/")]
    find = _make_finder(steps)
    find_parent = _make_finder(steps[:-1])
    readers = (
        []
        if isinstance(field, str)
        else [_make_field_reader(subfield) for subfield in field.layout.values()]
    )

    def read_text(node: Element) -> str | None:
        element = find(node)
        if element is None:
            return None
        content = "".join(element.itertext()) if len(element) else element.text or ""
        return content.strip(WHITE_SPACE) or None

    def read_first(node: Element) -> tuple | None:
        element = find(node)
        return (
            None if element is None else tuple([reader(element) for reader in readers])
        )

    def read_all(node: Element) -> list[tuple]:
        parent = find_parent(node)
        children = [] if parent is None else parent.findall(steps[-1])
        return [tuple([reader(child) for reader in readers]) for child in children]

    return {str: read_text, FirstElement: read_first, AllElements: read_all}[
        type(field)
    ]


def _struct_type(layout: Layout) -> StructType:
    return StructType(
        [StructField(name, _field_type(field)) for name, field in layout.items()]
    )


def _field_type(field: str | FirstElement | AllElements) -> DataType:
    if isinstance(field, str):
        return StringType()
    struct = _struct_type(field.layout)
    return ArrayType(struct) if isinstance(field, AllElements) else struct
