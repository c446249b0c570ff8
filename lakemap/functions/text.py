"""Reference extraction from SQL script text, as built-in Spark column expressions.

The extractor treats a script as text, never parses it: block comments are
deleted, the rest is lower-cased, line comments are cut, the text is split
into tokens, and every token directly after a ``from`` or ``join`` token is a
reference.  All of it is regular expressions and array functions that run in
the JVM; no Python runs per row.

The patterns are Java regular expressions.  Line breaks and white space follow
Python's ``str.splitlines`` and Unicode ``\\s`` so that scripts written on any
platform split the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A block comment: from '/*' to the nearest following '*/'; comments do not nest.
BLOCK_COMMENT = r"(?s)/\*.*?\*/"
# The characters that end a line: \n \r \v \f \x1c \x1d \x1e \x85    .
LINE_END_CHARS = r"\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}"
# One line break; \r\n counts once.
LINE_BREAK = r"\r\n|[" + LINE_END_CHARS + "]"
# A '--' or '#' comment up to the end of its line.
LINE_COMMENT = r"(--|#)[^" + LINE_END_CHARS + "]*"
# Unicode white space (as Python's str.isspace).
WHITE_SPACE = r"\t-\r\x1C-\x20\x{85}\p{Z}"
# Token separators: runs of white space, parentheses and semicolons.
TOKEN_SEP = "[" + WHITE_SPACE + "();]+"
# A 'from' or 'join' token followed by a non-empty token, captured in group 1.
# Applied after every separator run became one space; the lookahead lets the
# captured token itself be a keyword ('from join t' yields 'join' and 't').
REFERENCE = r"(?<![^ ])(?:from|join)(?= ([^ ]+))"

# Words that EXTRACT(.. FROM ..) leaves behind in the bronze extractor's output.
DATE_WORDS = ("to_date", "sysdate")
# The lake's layers, in flow order.
LAYERS = ("bronze", "silver", "gold")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_block_comments(text: Column | str) -> Column:
    """Delete every block comment, leaving nothing in its place, then lower-case."""
    return F.lower(F.regexp_replace(_col(text), BLOCK_COMMENT, ""))


def cut_line_comments(cleaned: Column | str) -> Column:
    """Cut each line at its first '--' or '#', keeping line breaks.

    A whole-line comment leaves an empty or blank line, which yields no token,
    so the tokens equal those of :func:`strip_line_comments`.
    """
    return F.regexp_replace(_col(cleaned), LINE_COMMENT, "")


def strip_line_comments(cleaned: Column | str) -> Column:
    """Split into lines, drop comment lines, cut the rest at '--'/'#', join with one space.

    This is the exact text the extractor tokenizes.  A final line break adds no
    empty line; text with no kept line gives ''.
    """
    body = F.regexp_replace(_col(cleaned), r"(?:" + LINE_BREAK + r")\z", "")
    lines = F.split(body, LINE_BREAK)
    kept = F.filter(lines, lambda line: ~line.rlike("^[" + WHITE_SPACE + "]*(--|#)"))
    cut = F.transform(kept, lambda line: F.regexp_replace(line, "(?s)(--|#).*", ""))
    return F.array_join(cut, " ")


def clean_text(text: Column | str) -> Column:
    """Block comments removed, lower-cased and line comments cut: the text tokens come from."""
    return cut_line_comments(strip_block_comments(text))


def tokens(text: Column | str) -> Column:
    """Non-empty tokens of a script, in order (array<string>)."""
    return F.array_remove(F.split(clean_text(text), TOKEN_SEP), "")


def extract_refs(text: Column | str) -> Column:
    """Every token directly after a 'from' or 'join' token, in text order with repeats.

    'select' and empty tokens are skipped.  Null text gives null.
    """
    spaced = F.regexp_replace(clean_text(text), TOKEN_SEP, " ")
    return F.array_remove(F.regexp_extract_all(spaced, F.lit(REFERENCE), 1), "select")


def source_refs(refs: Column | str, stop_words: tuple[str, ...] = DATE_WORDS) -> Column:
    """References without the stop words; order and repeats of the rest are kept."""
    words = [F.lit(w) for w in stop_words]
    return F.filter(_col(refs), lambda r: ~r.isin(*words))


def is_layer_ref(ref: Column, layers: tuple[str, ...] = LAYERS) -> Column:
    """True when the reference contains '<layer>.' anywhere (a substring test)."""
    test = F.lit(False)
    for layer in layers:
        test = test | ref.contains(layer + ".")
    return test


def layer_refs(refs: Column | str, layers: tuple[str, ...] = LAYERS) -> Column:
    """Distinct references naming a lake layer, sorted by code point."""
    return F.array_sort(F.array_distinct(F.filter(_col(refs), lambda r: is_layer_ref(r, layers))))


def script_refs(layer: Column | str, refs: Column | str) -> Column:
    """The per-script list the script dictionaries keep.

    Bronze: source references followed by layer references (a layer reference
    may repeat).  Silver and gold: layer references.
    """
    refs = _col(refs)
    return F.when(_col(layer) == "bronze", F.concat(source_refs(refs), layer_refs(refs))).otherwise(
        layer_refs(refs)
    )


def script_name(file_name: Column | str) -> Column:
    """The script's name: the file name with every '.sql' removed (case-sensitive)."""
    return F.replace(_col(file_name), F.lit(".sql"), F.lit(""))


def is_script_file(file_name: Column | str) -> Column:
    """True for files the lineage reads: names ending in '.sql' (case-sensitive)."""
    return _col(file_name).endswith(".sql")


def split_two_part(ref: Column | str) -> Column:
    """Parts of a reference with '"' removed, split at '.' (array<string>)."""
    return F.split(F.translate(_col(ref), '"', ""), r"\.")


def node_layer(node: Column | str, layers: tuple[str, ...] = LAYERS) -> Column:
    """Layer of a lineage node: the text before its first '.' when that is a layer, else null."""
    node = _col(node)
    head = F.substring_index(node, ".", 1)
    return F.when(node.contains(".") & head.isin(*layers), head)
