"""Replace personal texts in JSON objects by tokens that only equal texts share."""

from __future__ import annotations

import hashlib
import hmac
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_READER = json.JSONDecoder(parse_int=str, parse_float=str, strict=False)
_SPACE = " \t\n\r"


def token(text: str, secret: bytes) -> str:
    """A keyed hash: the same for equal texts, and not to be computed without the secret."""
    return hmac.new(secret, text.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32]


def mask_object(text: str, secret: bytes, keep: frozenset[str], hide: frozenset[str]) -> str:
    """The JSON object in text with its fields in order.

    Values of the fields in keep stay as they are written, as do null and empty texts. Texts in hide become ***, all other ones
    tokens, and values of other types 0.
    """
    after_space = lambda i: next(k for k in range(i, len(text)) if text[k] not in _SPACE)
    out, at = [], after_space(0) + 1
    while text[at := after_space(at)] != "}":
        if text[at] == ",":
            at = after_space(at + 1)
        name, end = _READER.raw_decode(text, at)
        start = after_space(after_space(end) + 1)
        value, stop = _READER.raw_decode(text, start)
        shown = text[start:stop]
        if name not in keep and value is not None and shown != '""':
            is_text = shown[0] == '"'
            shown = '"***"' if is_text and name in hide else f'"{token(value, secret)}"' if is_text else "0"
        out.append(f"{text[at:end]}:{shown}")
        at = stop
    return "{" + ",".join(out) + "}"


def masked(objects: Column, secret: bytes, keep: frozenset[str], hide: frozenset[str]) -> Column:
    """``mask_object`` of a column of valid JSON objects; null stays null.

    The secret goes to the tasks inside the function, so it shows in no plan and no event log.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_object(t, secret, keep, hide), na_action="ignore")

    return mask(objects)
