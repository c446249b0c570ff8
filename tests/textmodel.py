"""A plain-Python statement of the extraction rules, used to check the Spark expressions.

It follows the rules line by line on one string at a time, which is what
makes it a useful independent check and useless at scale.
"""

from __future__ import annotations


LINE_BREAKS = "\n\r\x0b\x0c\x1c\x1d\x1e\x85  "


def strip_block(text: str) -> str:
    out, i = [], 0
    while True:
        j = text.find("/*", i)
        if j < 0:
            out.append(text[i:])
            break
        k = text.find("*/", j + 2)
        if k < 0:
            out.append(text[i:])
            break
        out.append(text[i:j])
        i = k + 2
    return "".join(out).lower()


def split_lines(text: str) -> list[str]:
    lines, cur, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch in LINE_BREAKS:
            lines.append("".join(cur))
            cur = []
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        else:
            cur.append(ch)
        i += 1
    if cur:
        lines.append("".join(cur))
    return lines


def strip_lines(text: str) -> str:
    kept = []
    for line in split_lines(text):
        if line.lstrip().startswith(("--", "#")):
            continue
        cut = [p for p in (line.find("--"), line.find("#")) if p >= 0]
        kept.append(line[: min(cut)] if cut else line)
    return " ".join(kept)


def tokens(text: str) -> list[str]:
    cleaned = strip_lines(strip_block(text))
    out, cur = [], []
    for ch in cleaned:
        if ch.isspace() or ch in "();":
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def extract_refs(text: str | None) -> list[str] | None:
    if text is None:
        return None
    toks = tokens(text)
    return [b for a, b in zip(toks, toks[1:]) if a in ("from", "join") and b not in ("", "select")]


def layer_refs(text: str | None) -> list[str] | None:
    refs = extract_refs(text)
    if refs is None:
        return None
    return sorted({r for r in refs if "bronze." in r or "silver." in r or "gold." in r})


def source_refs(text: str | None) -> list[str] | None:
    refs = extract_refs(text)
    return None if refs is None else [r for r in refs if r not in ("to_date", "sysdate")]


def script_edges(layer: str, name: str, text: str | None) -> set[tuple[str, str]]:
    refs = extract_refs(text) or []
    if layer == "bronze":
        out = set()
        for r in refs:
            parts = r.replace('"', "").split(".")
            if len(parts) == 2:
                out.add((parts[0].lower(), ("bronze." + parts[1]).lower()))
        return out
    return {(r.lower(), f"{layer}.{name}".lower()) for r in layer_refs(text)}


