"""DOM-based XML helpers that share no traversal code with the library under test."""

import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError


def parse(xml_text):
    try:
        return minidom.parseString(xml_text or "")
    except ExpatError:
        return None


def children(node, name):
    nodes = node.childNodes if node else []
    return [n for n in nodes if n.nodeType == n.ELEMENT_NODE and n.localName == name]


def first(node, *path):
    for name in path:
        node = next(iter(children(node, name)), None)
    return node


def text(node, *path):
    element = first(node, *path)
    return element and _get_text_content(element).strip() or None


def parse_int(value, pattern):
    return int(value) if value and re.fullmatch(pattern, value, re.ASCII) else None


def _get_text_content(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_get_text_content, node.childNodes))
