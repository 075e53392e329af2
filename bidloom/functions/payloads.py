"""Strict JSON decoding of raw bid request bodies.

Spark's JSON reader ignores trailing text and coerces numbers to strings, and its variant type
rejects duplicate keys. Working around this takes several parses and measured three times slower
than Python's strict decoder over Arrow batches, so this one function runs as a Python UDF.
"""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUIRED_FIELDS = ("email", "query")
ERROR = "error"
_FRAMES_PER_LEVEL = 2


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_ascii_float(text: str) -> float:
    return float(text.encode("ascii"))


def _build_strict_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)


def _decode_deeply_nested(text: str) -> object:
    """Decode with the pure-Python JSON scanner, so nesting depth is limited only by memory."""
    decoder = _build_strict_decoder()
    # Unlike the C scanner, some versions of the Python scanner accept non-ASCII digits.
    decoder.parse_int = decoder.parse_float = _parse_ascii_float
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(
        original_limit + _FRAMES_PER_LEVEL * (text.count("[") + text.count("{"))
    )
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8, replacing unpaired surrogates (which UTF-8 can't encode) with U+FFFD."""
    try:
        return text.encode()
    except UnicodeEncodeError:
        return (
            text.encode("utf-16", "surrogatepass").decode("utf-16", "replace").encode()
        )


def _decode(decoder: json.JSONDecoder, body: bytes | None) -> tuple:
    try:
        text = (body or b"").decode()
        try:
            document = decoder.decode(text)
        except RecursionError:
            document = _decode_deeply_nested(text)
    except ValueError:
        return None, None, "not_json"
    if not isinstance(document, dict):
        return None, None, "not_object"
    email = document.get("email")
    query = document.get("query")
    if not isinstance(email, str):
        return None, None, "bad_email"
    if not isinstance(query, str):
        return None, None, "bad_query"
    return _encode_utf8(email), _encode_utf8(query), None


def decode_body(body: Column) -> Column:
    """Parse a request body into a struct with `email` and `query`, or `error` if it is invalid.

    A valid body is exactly one strict JSON object in which both fields are strings. Duplicate keys
    use the last value. The error is the first that applies of `not_json`, `not_object`,
    `bad_email` and `bad_query`.
    """
    fields = (*REQUIRED_FIELDS, ERROR)

    @F.arrow_udf(", ".join(f"{name} string" for name in fields))
    def decode_bodies(bodies: pa.Array) -> pa.Array:
        decoder = _build_strict_decoder()
        decoded = [
            _decode(decoder, raw_body)
            for raw_body in bodies.to_numpy(zero_copy_only=False)
        ]
        return pa.array(decoded, pa.struct([(name, pa.string()) for name in fields]))

    return decode_bodies(body.cast("binary"))
