"""Splitting raw CSV lines into fields.

A line first loses one leading byte-order mark (U+FEFF) and one trailing
carriage return.  Commas separate fields.  A field in double quotes loses them;
inside, commas are text and a doubled quote is one quote.  A field that starts
with a quote in any other way makes the line bad.  Quotes later in an unquoted
field are text (``6" loaf``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field with the comma before it.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'


def clean_csv_line(line: Column | str) -> Column:
    """The line without one leading U+FEFF and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"\A\x{FEFF}", ""), r"\r\z", "")


def csv_fields(line: Column | str) -> Column:
    """The fields of a raw line as an array, null for a bad line."""
    whole = F.concat(F.lit(","), clean_csv_line(line))
    found = F.regexp_extract_all(whole, F.lit(_FIELD), F.lit(0))

    def value(field: Column) -> Column:
        text = F.substring(field, 2, 1 << 30)
        inner = F.replace(F.regexp_replace(text, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
        return F.when(text.startswith('"'), inner).otherwise(text)

    return F.when(F.array_join(found, "") == whole, F.transform(found, value))
