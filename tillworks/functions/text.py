"""String cleaning, URL parsing and line break escaping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substring_index,
    translate,
    when,
)

from tillworks.functions import ColumnOrName, as_column


def slug(text: ColumnOrName) -> Column:
    """Lowercase a string, replace spaces and slashes with hyphens, and remove commas and quotes."""
    return translate(lower(text), " /,'\"", "--")


def expand_suffix(text: ColumnOrName, expansions: Mapping[str, str]) -> Column:
    """Expand a trailing abbreviation using the first match in `expansions`."""
    text = as_column(text)
    candidates = (
        when(
            text.endswith(suffix),
            concat(left(text, F.length(text) - len(suffix)), lit(expansion)),
        )
        for suffix, expansion in expansions.items()
    )
    return coalesce(*candidates, text)


def mask_prefix(text: ColumnOrName, length: int) -> Column:
    """Mask the first `length` characters with asterisks."""
    return overlay(text, repeat(lit("*"), length), 1, length)


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first '://' to the next '/' or '?'. Return '' if there is no scheme.

    Unlike `parse_url`, the URL helpers in this module tolerate malformed URLs.
    """
    return regexp_extract(url, r"://([^/?]*)", 1)


def url_query(url: ColumnOrName) -> Column:
    """Extract everything after the first '?', or an empty string if there is none."""
    return regexp_extract(url, r"(?s)\?(.*)", 1)


def url_file_name(url: ColumnOrName) -> Column:
    """Extract the last path segment before the query string."""
    return substring_index(substring_index(url, "?", 1), "/", -1)


def file_extension(file_name: ColumnOrName) -> Column:
    """Extract the extension after the last '.', or an empty string if there is none."""
    return regexp_extract(file_name, r"\.([^.]*+)\z", 1)


def escape_line_breaks(text: ColumnOrName) -> Column:
    """Escape backslashes, line feeds and carriage returns to produce a single-line string."""
    for char, escaped in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape_line_breaks(text: ColumnOrName) -> Column:
    """Undo `escape_line_breaks`."""
    paired_backslashes = r"(?<!\\)((?:\\\\)*+)"
    text = regexp_replace(text, paired_backslashes + r"\\n", "$1\n")
    text = regexp_replace(text, paired_backslashes + r"\\r", "$1\r")
    return replace(text, lit(r"\\"), lit("\\"))
