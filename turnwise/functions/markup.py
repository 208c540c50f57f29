"""SQL expressions that render XML elements.

Attribute values are also SQL expressions. Wrap free text in `escape_xml`, and use `fixed` or
`plain` to format doubles. Attributes with null values are omitted.
"""

from __future__ import annotations

from collections.abc import Mapping

from turnwise.functions.text import contains_any_sql, quoted

# XML entities for the characters that must be escaped in attribute values.
_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def escape_xml(text: str) -> str:
    """Escape XML special characters. Most values have none, so checking first is much cheaper than replacing."""
    escaped = text
    for character, entity in _ENTITIES.items():
        escaped = f"replace({escaped}, {quoted(character)}, {quoted(entity)})"
    return f"if({contains_any_sql(text, _ENTITIES)}, {escaped}, {text})"


def xml_literal(text: str) -> str:
    """Convert a constant string to an XML-escaped SQL literal."""
    return quoted(text.translate(str.maketrans(_ENTITIES)))


def fixed(number: str, places: int = 2) -> str:
    """Format a number with a fixed number of decimal places."""
    return f"string(cast({number} AS decimal(38, {places})))"


def plain(number: str) -> str:
    """Format a number at full precision, omitting the fractional part for integers."""
    return f"if(({number}) % 1 = 0 AND abs({number}) < 1e15, string(bigint({number})), string({number}))"


def _tag_prefix(tag: str, attributes: Mapping[str, str], indent: int) -> str:
    attributes_sql = "".join(
        f""", concat('{name}="', {value}, '"')""" for name, value in attributes.items()
    )
    return f"concat_ws(' ', '{'  ' * indent}<{tag}'{attributes_sql})"


def element(
    tag: str,
    attributes: Mapping[str, str],
    children: str | None = None,
    indent: int = 0,
) -> str:
    """Render a complete element on one line."""
    prefix = _tag_prefix(tag, attributes, indent)
    return (
        f"concat({prefix}, '/>')"
        if children is None
        else f"concat({prefix}, '>', {children}, '</{tag}>')"
    )


def opening_tag(tag: str, attributes: Mapping[str, str], indent: int = 0) -> str:
    """Render the opening tag of a multiline element."""
    return f"concat({_tag_prefix(tag, attributes, indent)}, '>')"


def closing_tag(tag: str, indent: int = 0) -> str:
    """Render the closing tag that matches an `opening_tag`."""
    return f"'{'  ' * indent}</{tag}>'"


def elements_from_maps(tag: str, attribute_maps: str) -> str:
    """Render one self-closing element per attribute map in an array, or '' if the array is null."""
    attributes_sql = f"""transform(map_entries(item), pair -> concat(pair.key, '="', {escape_xml("pair.value")}, '"'))"""
    return f"concat_ws('', transform({attribute_maps}, item -> concat(concat_ws(' ', '<{tag}', {attributes_sql}), '/>')))"
