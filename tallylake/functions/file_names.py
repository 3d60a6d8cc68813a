"""Column expressions that build sanitized file and folder names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for illegal file name characters and for the file name in a Content-Disposition header.
FORBIDDEN_CHARACTERS = r'[<>:"/\\|?*\x00-\x1f]'
HEADER_FILE_NAME_PATTERN = r"""(?iu)filename\*?=(?:UTF-8'')?"?([^";]+)"""
DEFAULT_ATTACHMENT_EXTENSION = "pdf"

# All Unicode whitespace characters are at or below U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def default_if_empty(text: Column, default: Column) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return F.when(text != "", text).otherwise(default)


def _sanitize_stem(name: Column) -> Column:
    sanitized = F.regexp_replace(trim_whitespace(name), FORBIDDEN_CHARACTERS, "_")
    return F.btrim(sanitized, F.lit(" ."))


def build_attachment_name(file_uuid: Column, name: Column, extension: Column) -> Column:
    """Build ``<uuid>_<name>.<extension>``, the name used unless the service returns another."""
    stem = default_if_empty(
        _sanitize_stem(default_if_empty(name, file_uuid)), F.substring(file_uuid, 1, 8)
    )
    suffix = F.ltrim(
        default_if_empty(extension, F.lit(DEFAULT_ATTACHMENT_EXTENSION)), F.lit(".")
    )
    return F.concat(file_uuid, F.lit("_"), stem, F.lit("."), suffix)


def build_inbox_name(file_id: Column, name: Column, extension: Column) -> Column:
    """Build ``<id>_<name>``, appending the lowercase extension unless the name ends with it."""
    id_text = file_id.cast("string")
    stem = default_if_empty(_sanitize_stem(name), F.concat(F.lit("file_"), id_text))
    suffix = F.concat(F.lit("."), F.lower(F.ltrim(extension, F.lit("."))))
    needs_suffix = (suffix != ".") & ~F.lower(stem).endswith(suffix)
    return F.concat(
        id_text, F.lit("_"), stem, F.when(needs_suffix, suffix).otherwise("")
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode ``text`` as a single URL path segment."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` once as UTF-8, preserving plus signs and malformed escapes."""
    text = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    text = F.replace(text, F.lit("+"), F.lit("%2B"))
    # Unicode replaces each byte of an encoded surrogate with U+FFFD; the JVM emits one for all three.
    return F.url_decode(F.regexp_replace(text, r"(?i)%ED(?=%[AB])", "%FF"))


def header_name(content_disposition: Column) -> Column:
    """The safe file name in a Content-Disposition header; null if it names no file."""
    raw_name = F.regexp_extract(content_disposition, HEADER_FILE_NAME_PATTERN, 1)
    decoded_name = percent_decode(trim_whitespace(raw_name))
    return F.when(
        raw_name != "", F.regexp_replace(decoded_name, FORBIDDEN_CHARACTERS, "_")
    )


def folder_name(text: Column) -> Column:
    """Convert ``text`` to a short ASCII folder name.

    Safe names are unchanged. Others are sanitized and given a hash suffix to avoid collisions.
    """
    prefix = F.substring(F.regexp_replace(text, r"[^\w-]", "_"), 1, 40)
    hashed_name = F.concat(prefix, F.lit("."), F.md5(text))
    return F.when(text.rlike(r"\A[\w-]{1,100}\z"), text).otherwise(hashed_name)
