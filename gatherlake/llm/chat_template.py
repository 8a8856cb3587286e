r"""Column expressions for rendering and parsing the chat template.

A conversation is ``<s>`` followed by ``<|role|>\ntext</s>\n`` for each turn. Control tokens in the
text are escaped by inserting a backslash after their first character: ``</s>`` becomes ``<\/s>``.
Already escaped tokens get an extra backslash, so escaping is reversible. Other text is unchanged.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"
ROLE_OPEN, ROLE_CLOSE = "<|", "|>\n"
TURN_END = "</s>\n"

# Matches what follows "<" or "[" in control tokens of this template or instruction-tuned tokenizers.
_CONTROL_TOKEN_SUFFIX = r"(?:\||/?s>|/?INST\]|/?SYS>>)"
_PAGE_CHARS = 1024


def escape(text: Column) -> Column:
    """Escape all control tokens in ``text``."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})", "$1")


def role_header(role: Column) -> Column:
    """Build the header that precedes a turn's text. The role is URL-encoded, so any name is safe."""
    return F.concat(F.lit(ROLE_OPEN), F.url_encode(role), F.lit(ROLE_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into turns, each with a ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, r"\|>\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(r"(?s)<\|(.*?)</s>\n"), 1), parse_turn
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Concatenate the unescaped text covered by the loss mask ``spans``, with no separator.

    Indexing by code point is a linear scan, so the text is split once into fixed-size pages and
    each span reads only the pages it overlaps. This avoids O(length * turns) work per conversation.
    """

    def concat_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_page, last_page = (
                F.floor(span[field] / _PAGE_CHARS).cast("int")
                for field in ("start", "end")
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            length = span["end"] - span["start"]
            return unescape(
                F.substring(page_text, span["start"] % _PAGE_CHARS + 1, length)
            )

        return F.array_join(F.transform(spans, extract_span), "")

    pages = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return F.transform(F.array(pages), concat_spans)[0]
