"""Decoding of nested cells landed as text.

A nested value (an elevation quantity, a measurement, a postal address) lands as
one text cell. Cells are JSON, or Python-literal text written by older crawlers
(single quotes, ``None``/``True``/``False``). Both decode to the same struct here,
entirely in the JVM: a quote-aware regular expression rewrites the three Python
keywords outside quoted strings, and the JSON reader accepts single quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Schemas of the nested cells.
QUANTITY = "unitCode string, value double"
MEASUREMENT = "unitCode string, value double, qualityControl string"
ADDRESS = ("`@type` string, streetAddress string, addressLocality string, "
           "addressRegion string, postalCode string")

_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}

# Python literal keywords and their JSON spelling.
_KEYWORDS = (("None", "null"), ("True", "true"), ("False", "false"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _outside_quotes(word: str) -> str:
    """Regex matching ``word`` only outside single- or double-quoted strings.

    ``\\G`` chains each match to the end of the previous one, and the group
    consumes whole quoted strings possessively, so a keyword inside a string
    is never reached.
    """
    return (r"\G((?:'(?:[^'\\]|\\.)*+'|\"(?:[^\"\\]|\\.)*+\"|(?!" + word + r")[^'\"])*+)" + word)


def repair_literal(c) -> Column:
    """Rewrite a Python-literal cell so the JSON reader takes it; JSON cells pass unchanged.

    Only cells holding a single quote can be Python literals, so others skip the rewrite.
    """
    c = _col(c)
    fixed = c
    for word, json_word in _KEYWORDS:
        fixed = F.regexp_replace(fixed, _outside_quotes(word), "$1" + json_word)
    fixed = F.regexp_replace(fixed, r"(?<!\\)\\x([0-9a-fA-F]{2})", r"\\u00$1")
    fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\'", r"$1\\u0027")
    return F.when(c.contains("'"), fixed).otherwise(c)


def literal_to_json(c) -> Column:
    """A JSON or Python-literal object as JSON text; null for anything else, also where text follows the object."""
    text = repair_literal(c)
    return F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), F.get_json_object(text, "$"))


def decode_cell(c, schema: str, repair: bool = True) -> Column:
    """A nested cell -> struct of ``schema``. Unparsable cells give a struct of nulls."""
    text = repair_literal(c) if repair else _col(c)
    return F.from_json(text, schema, _JSON_OPTIONS)


def finite(v: Column) -> Column:
    """Null for NaN and infinities, which are not usable readings."""
    return F.when(~(F.isnan(v) | v.isin(float("inf"), float("-inf"))), v)


def cell_value(c, schema: str = MEASUREMENT, repair: bool = True) -> Column:
    """The numeric ``value`` of a nested cell: null when empty, junk, quoted text or not finite."""
    return finite(decode_cell(c, schema, repair)["value"])


def cell_field(c, field: str, repair: bool = True) -> Column:
    """One text field of an object cell, such as a quality-control code."""
    return F.from_json(repair_literal(c) if repair else _col(c), f"`{field}` string", _JSON_OPTIONS)[field]


def is_object_cell(c) -> Column:
    """True when the cell is a JSON or Python-literal object (false for empty, junk or truncated)."""
    return F.from_json(repair_literal(c), "map<string,string>", _JSON_OPTIONS).isNotNull()


def cell_state(c) -> Column:
    """Classify a cell: ``empty``, ``unparsable``, ``null_value`` or ``usable``."""
    c = _col(c)
    return (F.when(c.isNull() | (c == ""), F.lit("empty"))
            .when(~is_object_cell(c), F.lit("unparsable"))
            .when(cell_value(c).isNull(), F.lit("null_value"))
            .otherwise(F.lit("usable")))
