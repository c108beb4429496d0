"""Text helpers as Spark expressions."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Null when the text is null or only white space, else the text."""
    return F.when(strip_ws(c) != "", c)


def shortest_number(x: Column) -> Column:
    """A double as its shortest decimal text: 25.0 -> '25', 24.5 -> '24.5'."""
    return F.when(x.isNull(), F.lit(None)).when(
        (x == F.floor(x)) & (F.abs(x) < 1e15), F.floor(x).cast("bigint").cast("string")
    ).otherwise(x.cast("string"))


def signed_odds(o: Column) -> Column:
    """Integer American odds as text, '+' when positive, empty when missing."""
    i = o.cast("bigint")
    return F.when(i.isNull(), F.lit("")).when(i > 0, F.concat(F.lit("+"), i.cast("string"))).otherwise(
        i.cast("string")
    )


def trim_decimals(x: Column, places: int) -> Column:
    """Round half-even to ``places`` decimals, then drop trailing zeros and a bare point."""
    text = F.format_string(f"%.{places}f", F.bround(x, places))
    return F.when(x.isNull(), F.lit("")).otherwise(F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", ""))


def clip_label(c: Column, width: int) -> Column:
    """Text of at most ``width`` characters: longer text keeps ``width - 1`` and gains '…'."""
    return F.when(F.char_length(c) <= width, c).otherwise(F.concat(F.substring(c, 1, width - 1), F.lit("…")))


def _element(content: str) -> str:
    """Pattern of an element with ``content``, or one that has none."""
    return rf"(?:<(?:br|wbr|img)\b[^>]*>|<!--(?:[^-]|-(?!->))*-->|<[A-Za-z][\w-]*\b[^>]*>{content}</[A-Za-z][\w-]*\s*>)"


#: What an element holds up to its end: text and whole elements, which may hold others three deep.
MARKUP_CONTENT = "[^<]*+"
for _ in range(3):
    MARKUP_CONTENT = rf"[^<]*+(?:{_element(MARKUP_CONTENT)}[^<]*+)*+"


def markup_text(content: Column) -> Column:
    """Text of a piece of markup: without tags, and with its character references decoded."""
    bare = F.regexp_replace(content, r"<!--(?:[^-]|-(?!->))*-->|<[^>]*>", "")
    pieces = F.regexp_extract_all(bare, F.lit(r"(&(?:#\d{1,7}|#[xX][0-9a-fA-F]{1,6}|\w{2,8});|[^&]++|&)"), 1)
    named = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (name, chr(code))])

    def decoded(piece: Column) -> Column:
        body = F.regexp_extract(piece, r"^&#?[xX]?(\w+);$", 1)
        code = F.when(piece.rlike("^&#[xX]"), F.conv(body, 16, 16)).when(piece.rlike("^&#"), F.conv(body, 10, 16))
        character = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        special = F.when(code.isNotNull(), character).otherwise(F.try_element_at(named, body))
        return F.when(piece.rlike("^&.+;$"), F.coalesce(special, piece)).otherwise(piece)

    return F.when(F.contains(bare, F.lit("&")), F.array_join(F.transform(pieces, decoded), "")).otherwise(bare)
