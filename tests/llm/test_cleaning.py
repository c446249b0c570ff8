"""Removing repeats, near copies and poor documents, against brute force on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakemap.llm.lines import drop_repeated_lines
from lakemap.llm import quality, similar
from lakemap.llm.quality import by_labels, largest, resample
from lakemap.llm.repeats import remove_repeats, suffix_array
from lakemap.llm.similar import next_length, similar_documents

SCHEMA = "doc_id long, text string, key string, place long"  # the last two clash with names used inside


def _documents(spark, rows):
    return spark.createDataFrame([(key, text, "x", 1) for key, text in rows], SCHEMA)


def _words(dice, n, kinds=400):
    return [f"w{dice.randrange(kinds)}" for _ in range(n)]


def test_suffix_array_equals_sorted_suffixes():
    dice = random.Random(1)
    for letters in (b"a", b"ab", b"ab\0", bytes(range(256))):
        for size in (0, 1, 2, 60):
            text = bytes(dice.choice(letters) for _ in range(size))
            assert suffix_array(text, 100) == sorted(range(size), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeated_bytes_go_and_others_stay(spark, crowd):
    dice = random.Random(2)
    common = "".join(dice.choice("abcdefg hé") for _ in range(300))

    def own(n):
        return "".join(dice.choice("ijklmn op") for _ in range(n))

    rows = [(i, own(i * 7) + common[i * 5 : 150 + i * 7] + own(i * 5)) for i in range(20)]
    rows += [(50, None), (51, ""), (52, "z" * 101), (53, "yx" * 90), (None, rows[3][1]), (54, "q" * 99)]
    rows += [(55, rows[4][1]), (55, rows[4][1])]
    bodies = [(key, (text or "").encode()) for key, text in rows]
    seen = Counter(body[i : i + 100] for _, body in bodies for i in range(len(body) - 99))
    want = []
    for key, body in bodies:
        gone = {j for i in range(len(body) - 99) if seen[body[i : i + 100]] > 1 for j in range(i, i + 100)}
        want.append((key, len(body), bytes(b for i, b in enumerate(body) if i not in gone)))
    got = remove_repeats(_documents(spark, rows), length=100, crowd=crowd, carry=["key"])
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got.collect()) == Counter(want)
    assert {r["carried"]["key"] for r in got.collect()} == {"x"}


def _near(a, b):
    """Whether two word lists are at most one changed, added or missing word apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_lines_said_earlier_go(spark):
    dice = random.Random(3)
    said = [_words(dice, n) for n in (4, 5, 6, 7, 8, 9, 15, 16, 17, 31, 32, 33)]
    rows = []
    for key in range(40):
        lines = []
        for _ in range(4):
            line = list(dice.choice(said))
            where = dice.randrange(len(line))
            change = dice.randrange(5)
            if change == 0:
                line[where] = "changed"
            elif change == 1:
                del line[where]
            elif change == 2:
                line.insert(where, "added")
            elif change == 3:
                line = line[::-1]
            lines.append(" ".join(line))
        rows.append((key, "\n".join(lines)))
    rows += [(90, None), (91, ""), (92, "\n\n")]
    earlier, want = [], {}
    for key, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = [w for w in line.split(" ") if w]
            if not words or not any(
                words == other or min(len(words), len(other)) >= 5 and _near(words, other) for other in earlier
            ):
                kept.append(line)
            earlier.append(words)
        want[key] = "\n".join(kept)
    got = drop_repeated_lines(_documents(spark, rows), carry=["key", "place"])
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


def test_short_and_unspaced_lines_go_if_said_earlier(spark):
    long_line = "我们昨天在公园里看见了一只白色的猫"
    rows = [
        (1, f"Read more\n\n \t\n\r\n{long_line}\n第一章\nhttps://example.com/1"),
        (2, f"Read more\n\n \t\n\r\n{long_line}\n第二章\nhttps://example.com/2"),
        (3, f"Read less\n{long_line.replace('白', '黑')}\n第二章\nown"),
    ]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(_documents(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "\n \t\n\r\n第二章\nhttps://example.com/2", 3: "Read less\nown"}


def test_similar_documents_equal_all_pairs(spark):
    dice = random.Random(4)
    rows = []
    for group in range(12):
        base = _words(dice, 150)
        for copy in range(group % 5 + 1):
            words = list(base)
            for _ in range(dice.randrange(5)):
                words[dice.randrange(150)] = "edited"
            rows.append((100 * group + copy, " ".join(words)))
    rows += [(5000, rows[0][1]), (5001, None), (5002, ""), (5003, "two words"), (5004, "two  words"), (None, rows[3][1])]
    sets = {}
    for _, text in rows:
        words = (text or "").split()
        sets[text or ""] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {
        a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets
    }
    copies = Counter(text or "" for _, text in rows)
    got = similar_documents(_documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["n_links"], r["n_copies"]) for r in got) == Counter(
        (key, len(links[text or ""]), copies[text or ""]) for key, text in rows
    )
    texts = {key: text or "" for key, text in rows}
    of_class = {r["doc_id"]: r["class_id"] for r in got}
    for one in texts:
        reached, new = {texts[one]}, {texts[one]}
        while new:
            new = {b for a in new for b in links[a]} - reached
            reached |= new
        assert of_class[one] == min(k for k, t in texts.items() if t in reached and k is not None)


def test_prefixes_shorten_until_the_recall_is_reached():
    def met(likeness, length):
        return 1 - (1 - likeness**length) ** similar.TREES

    length = next_length([0] * 10, 8, 0.8, 0.9999)
    assert met(0.8, length) >= 0.9999 > met(0.8, length + 1)
    assert next_length([0] * 10, length, 0.8, 0.9999) is None
    assert next_length([0] * 9 + [10**6], 8, 0.8, 0.9999) is None
    assert next_length([10**6] + [0] * 9, 8, 0.8, 0.9999) == length
    assert length < next_length([200] + [0] * 8 + [10**4], 8, 0.8, 0.9999) < 8
    assert next_length([5] * 10, 1, 0.1, 0.9999) is None


def test_forest_finds_every_link_of_a_planted_set(spark, monkeypatch):
    """Groups whose members lie at, above and below the threshold; blocks are small, so that nodes span several."""
    monkeypatch.setattr(similar, "BLOCK", 16)
    dice = random.Random(8)
    rows = []
    for group in range(30):
        base = _words(dice, 120)
        for _ in range(40):
            words = list(base)
            for _ in range(dice.randrange(4)):
                words[dice.randrange(120)] = f"edit{dice.randrange(3)}"
            rows.append((len(rows), " ".join(words)))
    sets = {text: {tuple(text.split()[i : i + 5]) for i in range(116)} for _, text in rows}
    groups = defaultdict(set)
    for at, text in rows:
        groups[at // 40].add(text)
    want = {
        a: sum(a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in group)
        for group in groups.values() for a in group
    }
    assert sum(want.values()) > 5_000
    got = {r["doc_id"]: r["n_links"] for r in similar_documents(_documents(spark, rows)).collect()}
    assert got == {key: want[text] for key, text in rows}


def test_held_out_documents_are_told_apart(spark):
    dice = random.Random(5)
    rows = [(i, " ".join(_words(dice, 80))) for i in range(300)]
    rows += [(1000 + i, " ".join(f"{w}%%%" for w in _words(dice, 80))) for i in range(60)]
    rows += [(2000, None), (2001, "w1 w2"), (None, rows[0][1])]
    labels = spark.createDataFrame([(i, 1, None) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    good = by_labels(labels)
    kept = {r["doc_id"] for r in resample(_documents(spark, rows), good).collect()}
    assert kept >= set(range(300)) | {2000, 2001, None}
    assert not kept & set(range(1000, 1060))
    assert resample(_documents(spark, rows), good, k=50).count() == 50
    assert resample(_documents(spark, []), good).count() == 0
    assert resample(_documents(spark, rows), by_labels(labels.limit(0))).count() == len(rows)


def test_documents_with_unwanted_words_go_however_well_they_read(spark):
    dice = random.Random(6)
    rows = [(i, " ".join(_words(dice, 200))) for i in range(400)]
    insults = ["Blork", "snarg", "fump"]  # made up for the test
    rows += [(1000 + i, " ".join(_words(dice, 100) + insults + _words(dice, 100))) for i in range(80)]
    labels = [(i, 1, int(i >= 1000)) for i, _ in rows if i % 2 == 0]
    known = by_labels(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r["doc_id"] for r in resample(_documents(spark, rows), known).collect()}
    assert kept == set(range(400))


def _weights_by_hand(texts, labels):
    """Every document's weight, from plain counts of all texts."""
    raw, target = Counter(), Counter()
    follows = {0: defaultdict(set), 1: defaultdict(set)}
    for key, text in texts.items():
        found = quality.ngram_buckets(text).tolist()
        raw.update(found)
        good, toxic = labels.get(key, (None, None))
        target.update(found if good and not toxic else [])
        words = re.findall(r"\w+|[^\w\s]+", text.lower())
        for before, word in zip(["", *words], words if toxic is not None else []):
            follows[toxic][word].add(before)
    share = sum(target.values()) / sum(raw.values())
    ratio = {b: math.log((target[b] + 10) / (n * share + 10)) + 0.15 for b, n in raw.items()}
    counts = {0: Counter(), 1: Counter()}
    for toxic, words in follows.items():
        for word, before in words.items():
            for part in {word[:n] for n in range(4, 13)}:
                counts[toxic][part] += len(before)
    good, bad = (sum(c.values()) for c in counts.values())
    telling = {}
    for part, n in counts[1].items():
        expected = (n + counts[0][part]) * bad / (good + bad)
        commoner = math.log((n + 0.5) / (bad + 1)) - math.log((counts[0][part] + 0.5) / (good + 1))
        if commoner > 2 and n - expected > 4 * math.sqrt(expected + 1):
            telling[part] = commoner
    weights = {}
    for key, text in texts.items():
        likeness = sum(ratio[b] for b in quality.ngram_buckets(text).tolist())
        words = set(re.findall(r"\w+|[^\w\s]+", text.lower()))
        unlike = sum(max(telling.get(w[:n], 0) for n in range(4, 13)) for w in words)
        weights[key] = min(likeness, -unlike) if unlike > 5 else likeness
    return weights


def test_weights_equal_plain_counts_and_the_largest_draws_stay(spark):
    dice = random.Random(8)
    texts = {i: " ".join(_words(dice, dice.choice([0, 1, 30, 90]), kinds=60)) for i in range(200)}
    for i in range(100, 200, 3):  # made up for the test: an insult in several forms
        texts[i] += "".join(f" {dice.choice(texts[i].split() or ['x'])} Snargle{dice.choice(['', 's', 'd'])}" for _ in range(3))
    labels = {i: (dice.randint(0, 1), int("Snargle" in texts[i])) for i in range(0, 200, 2)}
    known = by_labels(spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"))
    drawn = {r["doc_id"]: r for r in resample(_documents(spark, texts.items()), known, k=200).collect()}
    expected = {k: w for k, w in _weights_by_hand(texts, labels).items() if labels.get(k, (0, 0))[1] == 0}
    assert drawn.keys() == expected.keys()
    assert all(abs(drawn[k]["log_weight"] - w) < 1e-6 for k, w in expected.items())
    assert min(expected.values()) < -5
    kept = {r["doc_id"] for r in resample(_documents(spark, texts.items()), known).collect()}
    size = sum(w >= -5 for w in expected.values())
    assert kept == set(sorted(drawn, key=lambda k: -drawn[k]["draw"])[:size])


def test_largest_keeps_ties(spark):
    scores = spark.range(1000).select("id", (F.col("id") % 100).cast("double").alias("score"))
    assert largest(scores, "score", 25).count() == 30
    assert largest(scores, "score", 0).count() == 0
    assert largest(scores, "score", 5000).count() == 1000


@pytest.mark.parametrize("operator", [remove_repeats, drop_repeated_lines, similar_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(_documents(spark, [])).count() == 0
