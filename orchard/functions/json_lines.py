"""Accepting and parsing raw JSON Lines text.

A line is accepted when, after removing one leading byte-order mark (U+FEFF)
and surrounding whitespace, it is exactly one JSON object.  Spark's JSON
parser stops after the first value and ignores what follows, so the line is
parsed wrapped in ``[...]`` as an array: trailing text or a second value then
makes the array invalid or longer than one element; it must also parse as the
one value of an object.  Parser leniencies that
would accept non-JSON (single quotes, ``NaN``) are switched off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.functions.text import WHITESPACE_CLASS

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


def clean_line(line: Column | str) -> Column:
    """The line without one leading U+FEFF and without surrounding whitespace."""
    col = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(col, r"^\x{FEFF}", "")
    return F.regexp_replace(no_bom, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def is_single_object(clean: Column) -> Column:
    """True when ``clean`` (see ``clean_line``) is exactly one JSON object."""
    wrapped = F.from_json(F.concat(F.lit("["), clean, F.lit("]")), "array<string>", STRICT_JSON)
    # Brackets in the line could close the array early, but not this object, too.
    named = F.from_json(F.concat(F.lit('{"r":'), clean, F.lit("}")), "map<string,string>", STRICT_JSON)
    one = clean.startswith("{") & clean.endswith("}") & (F.size(wrapped) == 1) & (F.size(named) == 1)
    return F.coalesce(one, F.lit(False))


def parse_object(clean: Column, schema: StructType | str) -> Column:
    """The object's fields under a declared schema.  Keys match exactly; extra
    keys are ignored; a missing key or a value of the wrong JSON type gives
    null for that field only."""
    return F.from_json(clean, schema, STRICT_JSON)


def text_only(value: Column) -> Column:
    """The text of a VARIANT ``value``, null when it has another JSON type.  A field
    declared as text would take a number or an object as its text instead."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
