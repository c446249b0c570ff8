"""An opt-in stricter reference extractor that reads SQL more like a parser would.

Unlike the project's token-after-FROM rule, it skips string literals and
comments together (whichever starts first wins), removes identifier quotes,
follows comma-separated FROM lists, ignores FROM inside EXTRACT/TRIM/
SUBSTRING calls and drops names that the script defines as CTEs.  It is still
pattern matching, written as built-in regular-expression and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string literal (a doubled quote reads as two literals side by side), a block comment or a line comment, whichever starts first.
NOISE = r"(?s)'[^']*+'|/\*.*?\*/|--[^\n\r]*|#[^\n\r]*"
# FROM inside function calls: EXTRACT(x FROM ..), TRIM(.. FROM ..), SUBSTRING(.. FROM ..).
CALL_FROM = r"\b(extract|trim|substring|position|overlay)\s*\(([^()]*?)\bfrom\b"
IDENT = r"[\p{L}_][\p{L}\p{M}\p{N}_$]*(?:\.[\p{L}_][\p{L}\p{M}\p{N}_$]*)*"
# Words that end a table item instead of being its alias.
STOP = (
    "join|where|on|using|left|right|inner|outer|full|cross|natural|group|order|union|intersect|except|limit"
    "|having|window|qualify|lateral|select|set|values|when|then|else|end|as"
)
ITEM = rf"{IDENT}(?:\s+(?:as\s+)?(?!(?:{STOP})\b)[a-z_][a-z0-9_]*)?"
FROM_LIST = rf"\b(?:from|join)\s+({ITEM}(?:\s*,\s*{ITEM})*)"
CTE_NAME = r"(?:\bwith\s+(?:recursive\s+)?|,\s*)([a-z_][a-z0-9_]*)\s+as\s*\("


def normalized(sql_text: Column | str) -> Column:
    """Lower-cased text without literals, comments or identifier quotes."""
    col = F.col(sql_text) if isinstance(sql_text, str) else sql_text
    t = F.lower(F.regexp_replace(col, NOISE, " "))
    t = F.regexp_replace(t, r'"([^"]*)"', "$1")
    t = F.regexp_replace(t, r"`([^`]*)`", "$1")
    t = F.regexp_replace(t, r"\[([^\]]*)\]", "$1")
    return F.regexp_replace(t, CALL_FROM, "$1($2 ")


def strict_refs(sql_text: Column | str) -> Column:
    """Distinct tables the script reads (sorted), CTE names excluded; null text gives null."""
    t = normalized(sql_text)
    lists = F.regexp_extract_all(t, F.lit(FROM_LIST), 1)
    items = F.flatten(F.transform(lists, lambda s: F.split(s, r"\s*,\s*")))
    names = F.transform(items, lambda i: F.regexp_extract(i, "^(" + IDENT + ")", 1))
    ctes = F.regexp_extract_all(t, F.lit(CTE_NAME), 1)
    return F.array_sort(F.array_except(F.array_remove(names, ""), ctes))
