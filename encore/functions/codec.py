"""Listen-message codecs as column expressions.

A message value encodes one listen event as four comma-separated fields: user
code, song code, listen count and record id (``tid``).  Two layouts exist, a
bracketed tuple ``(148.0,25.0,3.0,17)`` and a plain ``148.0,25.0,3.0,17``.

Validation rules, checked in this order (the first failure is the reason):

* ``empty``   - null or empty value;
* ``bracket`` - exactly one of a leading ``(`` and a trailing ``)`` (or, for the
  plain-only decoder, any bracket at all);
* ``fields``  - fewer than four comma fields once one enclosing pair is removed;
  extra fields are ignored;
* ``code``    - field 1 or 2 is not a whole number from 0 to 2147483647
  (written ``148``, ``148.0`` or ``1.48E2``);
* ``count``   - field 3 is not a finite number;
* ``tid``     - field 4 is not a 64-bit integer.

A field holding a blank fails its check.  Everything is built from Spark SQL
functions, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Plain decimal or scientific notation, optional sign, no blanks or line breaks.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

INT_MAX = 2147483647

REASONS = ("empty", "bracket", "fields", "code", "count", "tid")


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _number(field: Column) -> Column:
    """The double a well-formed number field denotes; null if malformed."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def _code_ok(field: Column) -> Column:
    d = _number(field)
    return F.coalesce(d.isNotNull() & (d >= 0) & (d <= INT_MAX) & ((d % 1) == 0), F.lit(False))


def _count_ok(field: Column) -> Column:
    d = _number(field)
    return F.coalesce(d.isNotNull() & (d > float("-inf")) & (d < float("inf")), F.lit(False))


def _tid(field: Column) -> Column:
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def _body(value: Column, allow_brackets: bool) -> tuple[Column, Column]:
    opens = value.startswith("(")
    closes = value.endswith(")")
    if allow_brackets:
        problem = opens != closes
        body = F.when(opens & closes, value.substr(F.lit(2), F.length(value) - 2)
                      ).otherwise(value)
    else:
        problem = value.contains("(") | value.contains(")")
        body = value
    return problem, body


def reject_reason(value: Column | str, allow_brackets: bool = True) -> Column:
    """The first failing check of a message value, or null when it is valid."""
    v = _as_column(value)
    problem, body = _body(v, allow_brackets)
    parts = F.split(body, ",", -1)
    f1, f2, f3, f4 = (F.get(parts, i) for i in range(4))
    return (F.when(v.isNull() | (v == ""), F.lit("empty"))
            .when(problem, F.lit("bracket"))
            .when(F.size(parts) < 4, F.lit("fields"))
            .when(~(_code_ok(f1) & _code_ok(f2)), F.lit("code"))
            .when(~_count_ok(f3), F.lit("count"))
            .when(_tid(f4).isNull(), F.lit("tid")))


def decode_fields(value: Column | str, allow_brackets: bool = True) -> list[Column]:
    """Typed event columns (``newuserid, newsongid, listen_count, tid``) of a value.

    Only meaningful for values whose :func:`reject_reason` is null; malformed
    values yield nulls, never an error.
    """
    v = _as_column(value)
    _, body = _body(v, allow_brackets)
    parts = F.split(body, ",", -1)
    f1, f2, f3, f4 = (F.get(parts, i) for i in range(4))
    return [
        F.when(_code_ok(f1), _number(f1).cast("int")).alias("newuserid"),
        F.when(_code_ok(f2), _number(f2).cast("int")).alias("newsongid"),
        F.when(_count_ok(f3), _number(f3)).alias("listen_count"),
        _tid(f4).alias("tid"),
    ]


def format_double(x: Column | str) -> Column:
    """Shortest decimal text of a double, with at least one fraction digit.

    Spark renders doubles in Java's shortest round-trip form, switching to
    scientific notation from 1e7 and below 1e-3.  Whole numbers of that size are
    rewritten in plain notation (``12345678.0``); other values keep Java's text,
    which reads back to the same double.
    """
    c = _as_column(x)
    text = c.cast("string")
    whole_big = (F.abs(c) >= 1e7) & (F.abs(c) < 1e15) & ((c % 1) == 0)
    return F.when(whole_big, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))
                  ).otherwise(text)


def encode_value(newuserid: Column | str, newsongid: Column | str,
                 listen_count: Column | str, tid: Column | str,
                 brackets: bool = False) -> Column:
    """Message value of one event; null when any field is null.

    Codes and ``tid`` are written as integers and the count as a double, so the
    value decodes back to the same four fields.
    """
    cols = [_as_column(newuserid), _as_column(newsongid), _as_column(listen_count),
            _as_column(tid)]
    body = F.concat(cols[0].cast("bigint").cast("string"), F.lit(","),
                    cols[1].cast("bigint").cast("string"), F.lit(","),
                    format_double(cols[2]), F.lit(","),
                    cols[3].cast("bigint").cast("string"))
    if brackets:
        body = F.concat(F.lit("("), body, F.lit(")"))
    return body
