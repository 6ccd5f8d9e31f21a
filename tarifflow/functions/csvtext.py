"""Column functions for RFC 4180 text: splitting records into fields and encoding them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a separating comma: a quoted field (doubled quotes inside,
# closed by a quote or running to the end of an unclosed record) or an
# unquoted run without commas. Possessive quantifiers keep the JVM regex from
# recursing per character on long quoted notes.
_FIELD = r',("(?:[^"]++|"")*+(?:"|\z)|[^,"]*+)'


def split_record(text: Column) -> Column:
    """Split one record's text into raw field texts (quotes removed, '' for empty).

    A quoted field loses its enclosing quotes and has doubled quotes undone. A
    field left open at the end of the text keeps everything after its quote.
    Text without any quote, the usual case, is only cut at its commas.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        n_quotes = F.length(f) - F.length(F.replace(f, F.lit('"'), F.lit("")))
        closed = (n_quotes % 2 == 0) & (F.length(f) >= 2)
        inner = F.when(closed, F.substring(f, 2, F.length(f) - 2)).otherwise(
            F.substring(f, 2, F.length(f))
        )
        return F.when(f.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.when(text.contains('"'), F.transform(raw, unquote)).otherwise(F.split(text, ",", -1))


def without_cr(line: Column) -> Column:
    """A line without the single carriage return that may end it."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def empty_to_null(fields: Column) -> Column:
    """Empty field texts become NULL, as every CSV reader of the pipeline treats them."""
    return F.transform(fields, lambda f: F.when(f != "", f))


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def encode_field(value: Column) -> Column:
    """CSV text of one value: NULL empty; quoted when it holds , \" CR or LF."""
    needs = value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(value), F.lit(""))


def encode_record(values: Column) -> Column:
    """One CSV record (without its line feed) from an array of values."""
    return F.array_join(F.transform(values, encode_field), ",")
