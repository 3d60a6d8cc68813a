"""Parse a bill's file ids from the various formats the service returns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallylake.functions.file_names import trim_whitespace

# Quantifiers are possessive, so that a list of any length is matched without backtracking.
_QUOTED_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_ELEMENT_PATTERN = rf"(?>{_QUOTED_PATTERN}|-?(?:0|[1-9]\d*+)|None|null)"
_LIST_LITERAL_PATTERN = rf"(?s)\A\[\s*+(?:{_ELEMENT_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]\z"
_STRING_LITERAL_PATTERN = rf"(?s)\A{_QUOTED_PATTERN}\z"
_STRING_SEGMENT_PATTERN = (
    r"(?s)(?:\\u\p{XDigit}{4})++|\\x\p{XDigit}{2}|\\[0-3]?[0-7]{1,2}|\\.|[^\\]++"
)

# Elements that don't reference a file, and single-character escapes with their decoded values.
_EMPTY_ELEMENTS = ("None", "null", "0", "-0", '""', "''")
_ESCAPE_LETTERS = "abfnrtv"
_ESCAPED_CHARACTERS = "\a\b\f\n\r\t\v"


def _decode_segment(piece: Column) -> Column:
    escape_code = F.substr(piece, F.lit(2))
    decoded_unicode = F.get_json_object(F.concat(F.lit('"'), piece, F.lit('"')), "$")
    return (
        F.when(piece.rlike(r"\A\\u."), decoded_unicode)
        .when(piece.rlike(r"\A\\x."), F.char(F.conv(F.substring(piece, 3, 2), 16, 10)))
        .when(piece.rlike(r"\A\\[0-7]"), F.char(F.conv(escape_code, 8, 10)))
        .when(
            piece.rlike(rf"""\A\\[{_ESCAPE_LETTERS}\\/'"]"""),
            F.translate(escape_code, _ESCAPE_LETTERS, _ESCAPED_CHARACTERS),
        )
        .otherwise(piece)
    )


def _decode_element(element: Column) -> Column:
    unquoted = element.substr(F.lit(2), F.length(element) - 2)
    segments = F.regexp_extract_all(unquoted, F.lit(_STRING_SEGMENT_PATTERN), 0)
    return (
        F.when(
            element.contains("\\"),
            F.array_join(F.transform(segments, _decode_segment), ""),
        )
        .when(element.rlike(r"""\A['"]"""), unquoted)
        .otherwise(element)
    )


def attachment_ids(listed: Column) -> Column:
    """Parse ids from a list literal or a quoted string, treating any other text as a single id.

    A list may contain single- or double-quoted strings, integers and nulls. Nulls, zeros and empty
    strings are dropped. Order and duplicates are preserved. Null or blank input returns null.
    """
    text = trim_whitespace(listed)
    elements = F.regexp_extract_all(text, F.lit(f"(?s){_ELEMENT_PATTERN}"), 0)
    raw_ids = F.filter(elements, lambda element: ~element.isin(*_EMPTY_ELEMENTS))
    is_well_formed = text.rlike(f"{_LIST_LITERAL_PATTERN}|{_STRING_LITERAL_PATTERN}")
    return F.when(is_well_formed, F.transform(raw_ids, _decode_element)).when(
        text != "", F.array(text)
    )
