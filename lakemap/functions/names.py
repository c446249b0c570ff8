"""Table names in SQL text, told apart from what comments, literals and longer names hold.

A text is read from left to right by one pattern.  Each match starts where the
last one ended, steps over comments, literals and everything else that is no
lake table name, and ends with the next name.  Repeated parts are possessive,
so a match never goes back and long literals need no stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER = r"\p{L}\p{Nd}_"
# An unclosed quote runs to the end of the text; a doubled one stays inside.
DOUBLE_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
BACK_QUOTED = r"`(?:[^`]++|``)*+(?:`|\z)"
LITERAL = r"'(?:[^']++|'')*+(?:'|\z)"
COMMENT = r"(?:--|#)[^\n\r]*+|/\*(?s:.*?)\*/"
LAYER = r"(?i:bronze|silver|gold)"
LAKE_TABLE = (
    rf'(?<![{LETTER}.])(?:{LAYER}|"{LAYER}"|`{LAYER}`)\.'
    rf"(?:{DOUBLE_QUOTED}|{BACK_QUOTED}|[{LETTER}]++)(?![{LETTER}.])"
)
# What isn't a name: whole comments, literals and quoted names, characters that start none of these, and any other one.
OTHER = rf"{COMMENT}|{LITERAL}|{DOUBLE_QUOTED}|{BACK_QUOTED}|[^'\"`#/\-bsgBSG]++|(?s:.)"
NEXT_NAME = rf"\G((?:(?!{LAKE_TABLE})(?:{OTHER}))*+)({LAKE_TABLE})"


def qualify_names(text: Column, catalog: str) -> Column:
    """The text with ``catalog`` and a dot before each two-part lake table name; names that have a catalog stay."""
    return F.regexp_replace(text, F.lit(NEXT_NAME), F.lit(f"$1{catalog}.$2"))
