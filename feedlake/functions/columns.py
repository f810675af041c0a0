"""Scalar column functions used by the lake jobs."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Outcome labels of listing validation.
VALID = "valid"
MALFORMED = "malformed"
NOT_LISTING = "not_listing"


def empty_to_null(c: Column | str) -> Column:
    """An exactly empty string becomes NULL; blanks and other text stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace NULL with 0 in the given numeric columns."""
    cols = set(cols)
    return df.select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Cast the named columns, leaving the others and the column order alone."""
    return df.select(
        *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns]
    )


def _as_date(run_date: _dt.date | str | Column) -> Column:
    if isinstance(run_date, Column):
        return run_date.cast(T.DateType())
    return F.lit(str(run_date)).cast(T.DateType())


def stamp_calendar(df: DataFrame, run_date: _dt.date | str | Column) -> DataFrame:
    """Add ``year``, ``month`` and ``created_date`` from the processing date.

    ``created_date`` is the run date of the batch, never the post's creation
    time, so a past day can be replayed and yields the same rows.
    """
    d = _as_date(run_date)
    return df.withColumns(
        {
            "year": F.year(d).cast(T.IntegerType()),
            "month": F.month(d).cast(T.IntegerType()),
            "created_date": d,
        }
    )


def dateid_to_date(c: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` run-date tag into a DATE."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c, "yyyyMMdd")


def date_key(d: Column | str | _dt.date) -> Column:
    """Format a date as the ``yyyyMMdd`` tag used in keys and ``dateid``."""
    if isinstance(d, _dt.date):
        d = F.lit(d.isoformat()).cast(T.DateType())
    elif isinstance(d, str):
        d = F.col(d)
    return F.date_format(d, "yyyyMMdd")


def landing_key(d: Column | str | _dt.date) -> Column:
    """The landing object key of a run date: ``landing/popular_<yyyyMMdd>.json``."""
    return F.concat(F.lit("landing/popular_"), date_key(d), F.lit(".json"))


def row_total(*cols: Column | str) -> Column:
    """Unweighted sum of the given columns (the three gild tiers)."""
    out = None
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out = c if out is None else out + c
    return out


def parsed_body(body: Column | str) -> Column:
    """A response body as the first of two elements of a VARIANT array; NULL if it is no JSON.

    The parser ignores what follows a value, so anything left over must break
    the array.  An object that repeats a key doesn't parse: which value counts
    would be open.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))


def parsed_status(parsed: Column) -> Column:
    """Classify a ``parsed_body``; see ``listing_status``."""
    alone = F.size(F.try_variant_get(parsed, "$", "array<variant>")) == 2
    return (
        F.when(parsed.isNull() | ~alone, F.lit(MALFORMED))
        .when(parsed_posts(parsed).isNull(), F.lit(NOT_LISTING))
        .otherwise(F.lit(VALID))
    )


def parsed_posts(parsed: Column) -> Column:
    """The elements of ``data.children`` of a ``parsed_body`` (NULL unless that is an array)."""
    return F.try_variant_get(parsed, "$[0].data.children", "array<variant>")


def listing_status(body: Column | str) -> Column:
    """Classify a response body as ``valid``, ``malformed`` or ``not_listing``.

    A body is a valid listing when it parses as one JSON object whose
    ``data.children`` is an array, possibly empty.  Text that does not parse
    (empty, HTML, truncated) is ``malformed``; JSON of another shape, such as
    an error object or a NULL ``children``, is ``not_listing``.
    """
    # As an array element the parsed body has a name, so a filter on the status parses each body once, not at every mention.
    return F.transform(F.array(parsed_body(body)), parsed_status)[0]


def one_line_json(body: Column | str) -> Column:
    """Put a JSON text on one line without changing its value.

    JSON strings cannot hold raw CR or LF, so every CR/LF is insignificant
    white space and becomes a space.  NEL, LINE SEPARATOR and PARAGRAPH
    SEPARATOR may appear raw inside strings; they are rewritten as the
    equivalent escapes so no line-splitting reader breaks the record.  Keys,
    values and number formatting are kept byte for byte.
    """
    body = F.col(body) if isinstance(body, str) else body
    for ch, instead in (("\r", " "), ("\n", " "), ("\u0085", r"\u0085"), ("\u2028", r"\u2028"), ("\u2029", r"\u2029")):
        body = F.replace(body, F.lit(ch), F.lit(instead))
    return body
