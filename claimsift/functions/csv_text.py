"""CSV dialects and column expressions for parsing raw lines and records."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Encodings that Spark reads and writes with a single-byte line feed, keyed by Python codec name.
_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or only ASCII whitespace. Such lines sort before ``!``."""
    return (line < "!") & line.rlike(r"\A\s*+\z")


def strip_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some tools write before the header."""
    return F.when(
        line.startswith("\N{BYTE ORDER MARK}"), F.substr(line, F.lit(2))
    ).otherwise(line)


@dataclass(frozen=True)
class Dialect:
    """Format options for a CSV dataset.

    Attributes:
        separator: the field delimiter.
        escape: the character that escapes a quote or itself inside a quoted field. By default,
            quotes are doubled and backslashes are literal.
        encoding: UTF-8, ISO-8859-1 or US-ASCII. Invalid byte sequences fail the job.
        multiline: whether quoted fields can span multiple lines.
    """

    separator: str = ","
    escape: str = '"'
    encoding: str = "UTF-8"
    multiline: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or len(self.escape) != 1:
            raise ValueError("the separator and the escape are one character each")
        if self.separator in f'"\r\n{self.escape}':
            raise ValueError(f"{self.separator!r} can't separate fields")
        if codecs.lookup(self.encoding).name not in _CHARSETS:
            raise ValueError(
                f"the encoding must be one of {', '.join(_CHARSETS.values())}"
            )

    @property
    def charset(self) -> str:
        """Spark's name for the encoding."""
        return _CHARSETS[codecs.lookup(self.encoding).name]

    @property
    def options(self) -> dict[str, str]:
        """Spark CSV reader and writer options that preserve field text exactly."""
        return {
            "sep": self.separator,
            "escape": self.escape,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def decoded(self, raw_line: Column) -> Column:
        """Decode the bytes of a line using the dialect's encoding."""
        if self.charset == "UTF-8":
            return F.validate_utf8(raw_line)
        return F.decode(raw_line.cast("binary"), self.charset)

    def raw_fields(self, record: Column) -> Column:
        """Split a record into a variable-length array of fields, preserving quotes."""
        separator = _regex_escape(self.separator)
        pattern = rf'{separator}((?:"{self._quoted_body}"?)?[^{separator}]*+)'
        matches = F.regexp_extract_all(
            F.concat(F.lit(self.separator), record), F.lit(pattern)
        )
        return F.when(record.contains('"'), matches).otherwise(
            F.split(record, separator)
        )

    def field_value(self, raw_field: Column) -> Column:
        """Unquote and unescape an element of ``raw_fields``. Empty fields become null."""
        escape = _regex_escape(self.escape)
        body = F.regexp_extract(raw_field, rf'\A"({self._quoted_body})', 1)
        return (
            F.when(raw_field.isin("", '"', '""'), None)
            .when(
                raw_field.startswith('"'),
                F.regexp_replace(body, f'{escape}(["{escape}])', "$1"),
            )
            .otherwise(raw_field)
        )

    def header_names(self, record: Column) -> Column:
        """Parse a header into an array of column names. Unnamed columns get an empty string."""
        return F.transform(
            self.raw_fields(record),
            lambda raw: F.coalesce(self.field_value(raw), F.lit("")),
        )

    def ends_in_quotes(self, line: Column, starts_in_quotes: bool) -> Column:
        """Check whether a line ends inside a quoted field, given its initial quote state."""
        separator = _regex_escape(self.separator)
        body = self._quoted_body
        closed_field = rf'(?:"{body}"|(?!"))[^{separator}]*+{separator}'
        text = F.concat(F.lit('"'), line) if starts_in_quotes else line
        has_open_quote = text.rlike(rf'\A(?:{closed_field})*+"{body}\z')
        return F.when(line.contains('"'), has_open_quote).otherwise(starts_in_quotes)

    def bytes_end_in_quotes(
        self, lines: pa.Array, starts_in_quotes: bool
    ) -> np.ndarray:
        """Compute ``ends_in_quotes`` for an Arrow array of undecoded lines inside a task."""
        byte_patterns = []
        # Replace each multi-byte character with a sentinel byte that never occurs in UTF-8.
        for character, sentinel in ((self.separator, b"\xfe"), (self.escape, b"\xff")):
            encoded = character.encode(self.charset, "replace")
            if len(encoded) > 1:
                lines = pc.replace_substring(lines, encoded, sentinel)
                encoded = sentinel
            byte_patterns.append(rf"\x{encoded.hex()}")
        separator, escape = byte_patterns
        unquoted = f'(?:[^"{separator}][^{separator}]*)?'
        if self.escape == '"':
            unclosed = '(?:[^"]|"")*'
            closed = f'{unclosed}"{unquoted}'
        else:
            body = f'(?:[^"{escape}]|{escape}.)*'
            unclosed = f"{body}{escape}?"
            closed = f'{body}"[^{separator}]*'
        pattern = f'(?:(?:"{closed}|{unquoted}){separator})*"{unclosed}'
        if starts_in_quotes:
            pattern = f"{unclosed}|{closed}{separator}{pattern}"
        matches = pc.match_substring_regex(lines, rf"\A(?:{pattern})\z")
        return matches.to_numpy(zero_copy_only=False)

    @property
    def _quoted_body(self) -> str:
        """Regex for a quoted field's body. Possessive quantifiers ensure linear-time matching."""
        escape = _regex_escape(self.escape)
        escaped = '""' if self.escape == '"' else f'{escape}["{escape}]?+'
        return f'(?:[^"{escape}]++|{escaped})*+'


def _regex_escape(character: str) -> str:
    """Escape a character for use in a regex, including inside a character class."""
    return character if character.isalnum() else "\\" + character
