"""Hashtag and mention lists stored as list literals, and their clean form.

The corpus export stores each list as the text of a list literal, such as
``['a', "it's"]``: square brackets around comma-separated items, each in
single or double quotes with backslash escapes. A literal is checked against
that grammar first (so truncated literals, unbalanced quotes and unquoted
items give null) and then parsed by the JSON reader with single quotes
allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats keep the matcher from recursing, however long an item or a list is.
_SQ_ITEM = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_DQ_ITEM = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_ITEM = f"(?:{_SQ_ITEM}|{_DQ_ITEM})"
LIST_LITERAL = rf"^\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*+\s*,?)?\s*\]$"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


# An even run of backslashes before an escape belongs to itself.
_CODE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\(?:U([0-9a-fA-F]{8})|([0-7]{1,3}))"


def _as_json_escapes(literal: Column) -> Column:
    """Escapes by octal or eight-digit number, written as JSON writes such characters."""
    def four(n: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.hex(n.cast("long")), 4, "0"))

    def escape(before: Column, wide: Column, octal: Column) -> Column:
        n = F.when(wide != "", F.conv(wide, 16, 10)).otherwise(F.conv(octal, 8, 10)).cast("long")
        rest = n - 0x10000
        return F.concat(before, F.when(rest < 0, four(n)).otherwise(F.concat(four(0xD800 + F.floor(rest / 1024)), four(0xDC00 + rest % 1024))))

    groups = [F.regexp_extract_all(literal, F.lit(_CODE_ESCAPE), F.lit(i)) for i in (1, 2, 3)]
    between = F.split(literal, _CODE_ESCAPE, -1)
    codes = F.transform(F.arrays_zip(*[g.alias(n) for g, n in zip(groups, "abc")]), lambda e: escape(e["a"], e["b"], e["c"]))
    joined = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(codes, i), F.lit("")))), "")
    return F.when(literal.rlike(_CODE_ESCAPE), joined).otherwise(literal)


def parse_list_literal(literal: Column | str) -> Column:
    """``array<string>`` of the items, in order with repeats; null when the
    literal is null or malformed; ``[]`` gives an empty list."""
    c = F.col(literal) if isinstance(literal, str) else literal
    well_formed = c.rlike(LIST_LITERAL)
    # A trailing comma is valid in a list literal but not in JSON.
    as_json = F.regexp_replace(c, r",\s*\]$", "]")
    # Escapes that JSON lacks.
    as_json = _as_json_escapes(as_json)
    for escape, code in ((r"x([0-9a-fA-F]{2})", r"00$2"), ("a", "0007"), ("v", "000b")):
        as_json = F.regexp_replace(as_json, rf"(?<!\\)((?:\\\\)*+)\\{escape}", rf"$1\\u{code}")
    parsed = F.from_json(as_json, "array<string>", _JSON_OPTIONS)
    return F.when(well_formed, parsed)


def distinct_joined(items: Column | str, sep: str = "|") -> Column:
    """De-duplicate case-sensitively, sort by code point and join; '' for an
    empty list and null for null."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.array_sort(F.array_distinct(c)), sep)


def lower_items(items: Column | str) -> Column:
    c = F.col(items) if isinstance(items, str) else items
    return F.transform(c, lambda x: F.lower(x))
