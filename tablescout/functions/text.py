"""Text expressions: trimming, name patterns, catalog lines and documents, chat-page rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, listed as a regex class (usable by Java and RE2 regexes).
UNICODE_SPACE = (
    r"\t\n\x{0B}\x{0C}\r\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# What a question is trimmed of: Unicode White_Space plus the separators U+001C..U+001F.
STRIP_SPACE = UNICODE_SPACE + r"\x{1C}-\x{1F}"

# A word for hashing and token counts: a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip(col: Column, chars: str = STRIP_SPACE) -> Column:
    """Remove leading and trailing characters of the regex class ``chars``."""
    return F.regexp_replace(col, rf"^[{chars}]+|[{chars}]+\z", "")


def collapse_spaces(col: Column) -> Column:
    """Replace every run of Unicode whitespace by one space."""
    return F.regexp_replace(col, rf"[{UNICODE_SPACE}]+", " ")


def first_matching_label(name: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first ``(LIKE pattern, label)`` rule that ``name`` matches, else ``default``.

    Patterns follow SQL LIKE: case-sensitive, ``%`` is any run and ``_`` any one character.
    """
    expr = None
    for pattern, label in rules:
        expr = (F.when(name.like(pattern), F.lit(label)) if expr is None
                else expr.when(name.like(pattern), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def column_line(column_name: Column, data_type: Column, data_length: Column, nullable: Column,
                comment: Column) -> Column:
    """One column of a table document: ``  - NAME (TYPE[(LENGTH)])[ NOT NULL][ -- COMMENT]``.

    Arguments are text with missing values already replaced by ``''``. The length is printed
    whenever it is not empty, ``0`` included; ``NOT NULL`` needs exactly ``N``.
    """
    return F.concat(
        F.lit("  - "), column_name, F.lit(" ("), data_type,
        F.when(data_length != "", F.concat(F.lit("("), data_length, F.lit(")"))).otherwise(""),
        F.lit(")"),
        F.when(nullable == "N", F.lit(" NOT NULL")).otherwise(""),
        F.when(comment != "", F.concat(F.lit(" -- "), comment)).otherwise(""),
    )


def document_head(owner: Column, table_name: Column, description: Column) -> tuple[Column, Column]:
    """What stands before a table document's column lines: schema and table; then the optional
    description (its line stays, empty, when there is none) and ``Columns:``."""
    return (F.concat(F.lit("Schema: "), owner, F.lit("\nTable: "), table_name),
            F.concat(F.when(description != "", F.concat(F.lit("Description: "), description))
                     .otherwise(""), F.lit("\nColumns:")))


def document_text(owner: Column, table_name: Column, description: Column, lines: Column) -> Column:
    """A table document: its head, then the column lines, ending with a newline."""
    return F.concat(F.concat_ws("\n", *document_head(owner, table_name, description),
                                F.array_join(lines, "\n")), F.lit("\n"))


def document_id(owner: Column, table_name: Column) -> Column:
    """Document id ``OWNER.TABLE_NAME``, not escaped."""
    return F.concat(owner, F.lit("."), table_name)


def words(text: Column) -> Column:
    """The words (maximal letter or digit runs) of a text in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Number of words (maximal letter or digit runs) after lower-casing."""
    return F.size(words(text))


def escape_html(text: Column) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"`` so text shows literally inside HTML."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def render_markdown(text: Column, escape: bool = False) -> Column:
    """Chat-page HTML of a model answer, with five replacements in order.

    Fenced ``sql`` blocks (any case), other fences, inline code, single-line bold, then line
    breaks. Later steps also rewrite the inside of code blocks. With ``escape`` the answer is
    HTML-escaped first, so model output cannot inject markup; by default it is not, which is
    how the chat page shows answers.
    """
    source = escape_html(text) if escape else text
    out = F.regexp_replace(source, r"(?s)```(?i:sql)(.*?)```", "<pre><code>$1</code></pre>")
    out = F.regexp_replace(out, r"(?s)```(.*?)```", "<pre><code>$1</code></pre>")
    out = F.regexp_replace(out, r"`([^`]+)`", "<code>$1</code>")
    out = F.regexp_replace(out, r"\*\*([^\n\r\x{2028}\x{2029}]+?)\*\*", "<strong>$1</strong>")
    return F.replace(out, F.lit("\n"), F.lit("<br>"))


def code_blocks(text: Column) -> Column:
    """The inside of every fenced block, scanning left to right, shortest span."""
    return F.regexp_extract_all(text, F.lit(r"(?s)```(.*?)```"), 1)


def clean_code(block: Column) -> Column:
    """Code of one fenced block: a leading ``sql`` tag (any case) removed, then trimmed."""
    return strip(F.regexp_replace(block, r"^(?i:sql)", ""), UNICODE_SPACE)


def escape_angle_brackets(text: Column) -> Column:
    """Escape ``<`` and ``>`` for display; ``&`` is left alone."""
    return F.replace(F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
