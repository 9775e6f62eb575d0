"""Strict JSON parsing of message payloads that never fails a row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakehour.profile import PAYLOAD_SCHEMA

# Strict JSON: neither single-quoted strings nor NaN and Infinity are JSON.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _first(array: Column) -> Column:
    return F.get(array, F.lit(0))


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return _first(F.transform(F.array(value), body))


def _sole_value(text: Column, original: Column, value_type: DataType,
                end_mark: Callable[[Column], Column] = lambda last: last["_end"],
                result: Callable[[Column], Column] = _first) -> Column:
    """``text`` as ``value_type`` when it is exactly one JSON value, else NULL.

    ``from_json`` alone ignores text after the value and keeps fields read before a syntax error.
    The text is therefore read as the first of two array elements; the second holds a hash of the
    text, which the text cannot contain itself, and is reached only when nothing else precedes it.
    """
    end = F.xxhash64(original).cast("string")
    array = F.concat(F.lit("["), text, F.lit(',{"_end":"'), end, F.lit('"}]'))
    return _once(
        F.from_json(array, ArrayType(value_type), _JSON_OPTIONS),
        lambda a: F.when((F.size(a) == 2) & (end_mark(F.get(a, F.lit(1))) == end),
                         result(a)),
    )


def _leaf_names(schema: StructType) -> Iterator[str]:
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from _leaf_names(field.dataType)
        else:
            yield field.name


def parse_payload(payload: Column | str, schema: StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse a JSON text against ``schema``, a struct of strings and structs of strings.

    Anything that is not exactly one JSON object (NULL, empty, malformed or truncated text, text
    after the object, a top-level array, scalar or ``null``) yields a NULL struct, so every leaf
    reads as NULL and the row is kept. Field names match case-sensitively and unknown fields are
    ignored. A sub-object given as a string yields a NULL sub-struct while its siblings survive,
    and a number or boolean where a string is declared yields its text as written (``1.50`` stays
    ``1.50``). The struct carries one more field, ``_end``, which is of no use to callers.
    """
    p = _column(payload)
    # from_json rewrites numbers (1e2 becomes 100.0), so those in declared fields are quoted. An
    # unescaped quote, the name, a quote and a colon are always a field name in valid JSON.
    names = "|".join(sorted(set(_leaf_names(schema))))
    quoted = F.regexp_replace(
        p, rf'((?<!\\)"(?:{names})"\s*:\s*)({_NUMBER})(?=\s*[,}}])', '$1"$2"')
    marked = StructType(schema.fields + [StructField("_end", StringType())])
    return _sole_value(quoted, p, marked)


def top_level_names(payload: Column | str) -> Column:
    """Distinct top-level field names of a JSON object; NULL for anything else."""
    p = _column(payload)
    fields = _sole_value(p, p, MapType(StringType(), StringType()))
    return F.array_distinct(F.map_keys(fields))


def is_json(text: Column | str) -> Column:
    """True when a text is exactly one JSON value of any kind."""
    p = _column(text)
    found = _sole_value(p, p, StringType(), lambda last: F.get_json_object(last, "$._end"),
                        lambda _: F.lit(True))
    return F.coalesce(found, F.lit(False))


def payload_problem(payload: Column | str, uuid: Column | str) -> Column:
    """Classify why a payload yields no user id; NULL when ``uuid`` is present.

    Returns ``'null'`` for a NULL payload, ``'empty'`` for empty or all-blank text,
    ``'malformed'`` for text that is not valid JSON (truncated text and text after the value
    included), ``'not_object'`` for valid JSON whose top level is not an object, and
    ``'no_uuid'`` otherwise.
    """
    p = _column(payload)
    return (
        F.when(_column(uuid).isNotNull(), F.lit(None).cast("string"))
        .when(p.isNull(), F.lit("null"))
        .when(p.rlike(r"^\s*$"), F.lit("empty"))
        .when(~is_json(p), F.lit("malformed"))
        .when(~p.rlike(r"^\s*\{"), F.lit("not_object"))
        .otherwise(F.lit("no_uuid"))
    )
