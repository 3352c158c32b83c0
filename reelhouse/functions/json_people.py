"""People named in JSON documents: who is there, and the text without some of them.

People are the elements of ``created_by`` with an id, in every top-level object
of a text. Only the erased elements are cut out; all other text stays as it is,
down to the digits of a number and the order of keys.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F


def _make_finder():
    import json
    import re

    space = re.compile(r"[ \t\n\r]*")

    def no_constants(name):
        raise ValueError(f"not JSON: {name}")

    def whole(digits):
        return int(digits) if len(digits) < 21 else None  # thousands of digits are valid JSON, but no id

    def behind(text, at):
        return space.match(text, at).end()

    def items(text, at, close, one):
        """Walk the comma-separated items from an opening bracket at ``at``; ``one`` reads an item and returns its end."""
        at = behind(text, at + 1)
        if text[at:at + 1] == close:
            return at + 1
        while True:
            at = behind(text, one(at))
            if text[at:at + 1] == close:
                return at + 1
            if text[at:at + 1] != ",":
                raise ValueError(f"no comma at {at}")
            at = behind(text, at + 1)

    def person(value):
        found = value.get("id") if isinstance(value, dict) else None
        if isinstance(found, str) and re.fullmatch(r"-?[0-9]{1,19}", found) or isinstance(found, float) and found.is_integer():
            found = int(found)
        return found if type(found) is int and -(2**63) <= found < 2**63 else None

    def lists(text):
        """For each ``created_by`` list: its start, its end, and (person, start, end) of its elements. Raises ValueError if not JSON."""
        out, read = [], json.JSONDecoder(parse_constant=no_constants, parse_int=whole).raw_decode

        def field(at):
            key, at = read(text, at)
            at = behind(text, at)
            if not isinstance(key, str) or text[at:at + 1] != ":":
                raise ValueError(f"no field at {at}")
            at = behind(text, at + 1)
            if key != "created_by" or text[at:at + 1] != "[":
                return read(text, at)[1]
            elements = []

            def element(start):
                value, end = read(text, start)
                elements.append((person(value), start, end))
                return end

            end = items(text, at, "]", element)
            out.append((at, end, elements))
            return end

        def document(at):
            return items(text, at, "}", field) if text[at:at + 1] == "{" else read(text, at)[1]

        at = behind(text, 0)
        if at == len(text):
            raise ValueError("no JSON value")
        while at < len(text):
            at = behind(text, items(text, at, "]", document) if text[at] == "[" else document(at))
        return out

    return lists


def people_in():
    """A column function: ids of all people in a text, repeats included, or NULL if it isn't JSON throughout."""
    lists = _make_finder()

    @F.pandas_udf("array<bigint>")
    def _people(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            try:
                out.append(None if text is None else [who for _, _, elements in lists(text) for who, _, _ in elements if who is not None])
            except (ValueError, RecursionError):
                out.append(None)
        return pd.Series(out, dtype=object)

    return _people


def without_people():
    """A column function of a text and an array of ids: the text without these people. It must be JSON throughout."""
    lists = _make_finder()

    @F.pandas_udf("string")
    def _without(texts: pd.Series, ids: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, ids):
            gone, parts, at = set(gone), [], 0
            for start, end, elements in lists(text):
                stay = [text[a:b] for who, a, b in elements if who not in gone]
                if len(stay) < len(elements):
                    parts += [text[at:start], "[", ", ".join(stay), "]"]
                    at = end
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return _without
