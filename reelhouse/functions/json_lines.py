"""Strict checks of JSON text against a Spark schema, as Arrow-batched UDFs.

Spark's JSON reader is lenient where a load must not be: it turns a number
into text for a string column, drops trailing content after the first value
and reads "95" as 95. These helpers decide, per line, whether the text is
exactly one JSON value and whether every field named like a schema column
holds a value of that column's type; parsing of accepted lines stays with
Spark's ``from_json``.

The UDF bodies are closures built by factories, so executors receive them by
value and need nothing but the Python standard library, pandas and PyArrow.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reasons a landing line is rejected, in the order they are checked.
BLANK, NOT_JSON, NOT_OBJECT, TYPE_MISMATCH = "blank", "not_json", "not_object", "type_mismatch"


def type_spec(dt: T.DataType):
    """A plain, picklable description of a Spark type for the checker."""
    if isinstance(dt, T.StructType):
        return ("struct", {f.name: type_spec(f.dataType) for f in dt.fields})
    if isinstance(dt, T.ArrayType):
        return ("array", type_spec(dt.elementType))
    if isinstance(dt, T.LongType):
        return "bigint"
    if isinstance(dt, T.DoubleType):
        return "double"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.StringType):
        return "string"
    raise TypeError(f"unsupported type in a document schema: {dt.simpleString()}")


def _make_checker(spec):
    import json

    def no_constants(name):
        raise ValueError(f"not JSON: {name}")

    def fits(v, s) -> bool:
        if v is None:
            return True
        if s == "bigint":
            return type(v) is int and -(2**63) <= v < 2**63
        if s == "double":
            return type(v) in (int, float)
        if s == "boolean":
            return type(v) is bool
        if s == "string":
            return type(v) is str
        kind, inner = s
        if kind == "array":
            return type(v) is list and all(fits(x, inner) for x in v)
        return type(v) is dict and all(fits(v[k], t) for k, t in inner.items() if k in v)

    def problem(text):
        if text is None or text.strip() == "":
            return "blank"
        try:
            value = json.loads(text.strip(), parse_constant=no_constants)
        except (ValueError, RecursionError):  # nesting of many thousand levels can't be read
            return "not_json"
        if type(value) is not dict:
            return "not_object"
        if not fits(value, spec):
            return "type_mismatch"
        return None

    return problem


def trimmed(value: Column | str) -> Column:
    """The text without surrounding white space of any kind, the same that Python's strip() removes."""
    return F.regexp_replace(value, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def line_problem(schema: T.StructType):
    """A column function giving the first reason a line is rejected, or NULL when accepted."""
    check = _make_checker(type_spec(schema))

    @F.pandas_udf(T.StringType())
    def _problem(lines: pd.Series) -> pd.Series:
        return lines.map(check)

    return _problem


def _make_splitter():
    import json
    import re

    ws = " \t\n\r"
    half = re.compile("[\ud800-\udfff]")

    def line(value) -> str:
        text = json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
        # Half a surrogate pair is valid JSON only as an escape.
        return half.sub(lambda m: f"\\u{ord(m.group()):04x}", text)

    def no_constants(name):
        raise ValueError(f"not JSON: {name}")

    def split(text):
        """Every JSON value in ``text`` in order, each as one compact line."""
        if text is None:
            raise ValueError("member has no content")
        strict = json.JSONDecoder(parse_constant=no_constants)
        out, i, n = [], 0, len(text)
        while True:
            while i < n and text[i] in ws:
                i += 1
            if i >= n:
                break
            value, i = strict.raw_decode(text, i)
            out.append(line(value))
        if not out:
            raise ValueError("member holds no JSON value")
        return out

    return split


#: Texts that are Python strings at a time; the rest of a batch stays in Arrow's compact form.
TEXTS = 100


def _make_lister(values, size: int):
    def lists(*columns):
        """What ``values`` gives for each row of the Arrow columns, as an Arrow array of lists."""
        kind, out = pa.list_(pa.string()), []
        for i in range(0, len(columns[0]), size):
            out.append(pa.array([values(*row) for row in zip(*(c.slice(i, size).to_pylist() for c in columns))], kind))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    return lists


def json_values(label: Column | str) -> Column:
    """Split a text column into its JSON values as compact one-line JSON (array of strings).

    Any text that is not a sequence of valid JSON values stops the query with an
    error naming the offending ``label`` value.
    """
    split = _make_splitter()

    def values(text, name):
        try:
            return split(text)
        except (ValueError, RecursionError) as e:
            raise ValueError(f"unparsable JSON in {name}: {e}") from None

    lists = _make_lister(values, TEXTS)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def _split(texts: pa.Array, names: pa.Array) -> pa.Array:
        return lists(texts, names)

    return lambda text: _split(text, F.col(label) if isinstance(label, str) else label)


def json_documents(schema: T.StructType):
    """A column function: the documents of a text as compact one-line JSON, or NULL if it isn't one or more of them.

    A document is a JSON object whose fields fit ``schema``.
    """
    split, problem = _make_splitter(), _make_checker(type_spec(schema))

    def documents(text):
        try:
            values = split(text)
        except (ValueError, RecursionError):
            return None
        return None if any(map(problem, values)) else values

    lists = _make_lister(documents, TEXTS)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def _documents(texts: pa.Array) -> pa.Array:
        return lists(texts)

    return _documents
