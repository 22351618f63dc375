"""JSON text utilities for cases where a standard parse/serialize round trip would reformat values."""

from __future__ import annotations

import json
from collections.abc import Container

import numpy as np

_OPENS, _CLOSES, _COMMA, _COLON, _SPACE = range(1, 6)
_BYTE_CLASSES = {
    b"[{": _OPENS,
    b"]}": _CLOSES,
    b",": _COMMA,
    b":": _COLON,
    b" \t\r\n": _SPACE,
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for members, byte_class in _BYTE_CLASSES.items()
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


class _RawNumber(str):
    """A JSON number stored as its original source text."""


def indent_json(text: str) -> str:
    """Pretty-print valid JSON with two-space indents. Only whitespace changes, so numbers keep their precision."""
    data = text.encode()
    # Mask escaped backslashes and quotes so that every remaining quote is a string delimiter.
    is_quote = np.frombuffer(
        data.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8
    ) == ord('"')
    byte_classes = np.frombuffer(
        data.translate(_BYTE_CLASS_TABLE), np.uint8
    ) * ~np.logical_xor.accumulate(is_quote)
    minified = np.frombuffer(data, np.uint8)[byte_classes != _SPACE]
    byte_classes = byte_classes[byte_classes != _SPACE]

    is_open = byte_classes == _OPENS
    is_close = byte_classes == _CLOSES
    line_breaks = np.flatnonzero(
        (is_open[:-1] != is_close[1:]) | (byte_classes[:-1] == _COMMA)
    )
    depths = np.cumsum(
        is_open[line_breaks].astype(np.int64) - is_close[line_breaks + 1]
    )
    offset_deltas = np.ones(len(minified), np.int64)
    offset_deltas[1:] += byte_classes[:-1] == _COLON
    offset_deltas[line_breaks + 1] += 1 + 2 * depths
    offsets = np.cumsum(offset_deltas) - 1

    output = np.full(offsets[-1] + 1, ord(" "), np.uint8)
    output[offsets] = minified
    output[offsets[line_breaks] + 1] = ord("\n")
    return output.tobytes().decode()


def is_json(text: str) -> bool:
    """Return whether the text is exactly one standard JSON value.

    Input that hits Python's recursion limit is assumed to be valid.
    """
    try:
        _parse(text)
    except ValueError:
        return False
    except RecursionError:
        pass
    return True


def stringify_fields(body: bytes, field_names: Container[str]) -> bytes:
    """Convert non-string, non-null values of the named fields to compact JSON strings.

    Number formatting and key order are preserved. A body that cannot be parsed is returned unchanged.
    """
    try:
        return _serialize(_parse(body.decode()), field_names).encode()
    except (ValueError, RecursionError):
        return body


def _parse(text: str) -> object:
    """Parse JSON, representing objects as tuples of key-value pairs and numbers as their source text."""
    return json.loads(
        text,
        object_pairs_hook=tuple,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=_reject_constant,
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _serialize(value: object, string_fields: Container[str]) -> str:
    def serialize_field(name: str, field_value: object) -> str:
        if (
            name in string_fields
            and field_value is not None
            and type(field_value) is not str
        ):
            field_value = _serialize(field_value, ())
        return f"{_serialize(name, string_fields)}:{_serialize(field_value, string_fields)}"

    if isinstance(value, tuple):
        return "{" + ",".join([serialize_field(*pair) for pair in value]) + "}"
    if isinstance(value, list):
        return (
            "["
            + ",".join([_serialize(element, string_fields) for element in value])
            + "]"
        )
    # Escape non-ASCII characters only in the outer document, where a lone surrogate would break UTF-8 encoding.
    return (
        str(value)
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=bool(string_fields))
    )
