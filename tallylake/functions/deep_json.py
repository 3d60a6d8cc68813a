"""Iterative decoding and encoding of JSON nested beyond Python's recursion limit."""

import re
from collections.abc import Callable
from typing import Any

_DELIMITER_PATTERN = re.compile(r"[ \t\n\r]*([\[\]{},:]?)")
_CONTAINER_TYPE_BY_BRACKET = {"[": list, "{": dict}
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def decode_nested(
    text: str, decode_scalar: Callable[[str, int], tuple[Any, int]]
) -> Any:
    """Decode a single JSON value, raising ``ValueError`` if ``text`` is malformed.

    ``decode_scalar`` returns the scalar at a given position along with its end position.
    """

    def read_delimiter(start: int, allowed: str = "[]{},:") -> tuple[str, int]:
        match = _DELIMITER_PATTERN.match(text, start)
        if match[1] not in allowed:
            raise ValueError(f"unexpected {match[1]} at {start}")
        return match[1], match.end()

    root = []
    stack, pos = [root], 0
    while True:
        parent = stack[-1]
        if type(parent) is dict:
            key, pos = decode_scalar(text, read_delimiter(pos, "")[1])
            colon, pos = read_delimiter(pos, ":")
            if type(key) is not str or not colon:
                raise ValueError(f"no key before {pos}")
        else:
            key = len(parent)
            parent.append(None)

        opening_bracket, pos = read_delimiter(pos, "[{")
        if opening_bracket:
            parent[key] = child = _CONTAINER_TYPE_BY_BRACKET[opening_bracket]()
            stack.append(child)
            if read_delimiter(pos)[0] != _CLOSING_BRACKETS[type(child)]:
                continue
        else:
            parent[key], pos = decode_scalar(text, pos)

        delimiter, pos = read_delimiter(pos)
        while len(stack) > 1 and delimiter == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            delimiter, pos = read_delimiter(pos)
        if len(stack) == 1 and not delimiter and pos == len(text):
            return root[0]
        if len(stack) == 1 or delimiter != ",":
            raise ValueError(f"unexpected text before {pos}")


def encode_nested(value: Any, encode_scalar: Callable[[Any], str]) -> str:
    """Encode ``value`` as JSON with sorted keys and a space after each separator."""
    chunks = []
    stack = [(enumerate([("", value)]), "")]
    while stack:
        remaining, closing_bracket = stack[-1]
        for index, (prefix, member) in remaining:
            chunks.append(f", {prefix}" if index else prefix)
            if type(member) is dict:
                children = [
                    (f"{encode_scalar(key)}: ", member[key]) for key in sorted(member)
                ]
            elif type(member) is list:
                children = [("", element) for element in member]
            else:
                chunks.append(encode_scalar(member))
                continue
            chunks.append("{" if type(member) is dict else "[")
            stack.append((enumerate(children), _CLOSING_BRACKETS[type(member)]))
            break
        else:
            chunks.append(closing_bracket)
            stack.pop()
    return "".join(chunks)
