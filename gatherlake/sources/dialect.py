"""CSV dialects for input and export files."""

from dataclasses import dataclass

# Values that represent null in the platform's files, quoted or not. Writers use the first one.
NULL_TOKENS = ("NULL", "null", "NA", "")


@dataclass(frozen=True)
class CsvDialect:
    """A CSV format with one header line and optional double quotes, escaped by doubling.

    The encoding must be ASCII-compatible. ``line_end`` applies only to exports; loads accept both
    LF and CRLF.
    """

    encoding: str
    separator: str = ","
    line_end: str = "\n"
    null_tokens: tuple[str, ...] = NULL_TOKENS

    @property
    def record_options(self) -> dict[str, str]:
        """Spark CSV options for one record. Backslashes are literal and whitespace is preserved."""
        return {
            "sep": self.separator,
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    @property
    def file_options(self) -> dict[str, str]:
        """Spark CSV options for whole files. Setting ``lineSep`` preserves quoted line breaks."""
        return {
            **self.record_options,
            "header": "true",
            "multiLine": "true",
            "encoding": self.encoding,
            "lineSep": self.line_end,
        }

    def nullified(self, column: str) -> str:
        """Build SQL that converts null tokens to null, as Spark's reader accepts only one token."""
        escaped = (
            token.replace("\\", "\\\\").replace("'", "\\'")
            for token in self.null_tokens
        )
        literals = ", ".join(f"'{token}'" for token in escaped)
        return f"IF({column} IN ({literals}), NULL, {column})"


INPUT_DIALECT = CsvDialect(encoding="ISO-8859-1")

# Uppercasing can produce characters outside Latin-1 (U+00FF becomes U+0178), so exports use UTF-8.
EXPORT_DIALECT = CsvDialect(encoding="UTF-8")
