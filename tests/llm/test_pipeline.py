"""The stages that turn documents into training sequences, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from lakemap.llm.bpe import load_ranks

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(key, text, "en", len(text or "")) for key, text in rows], SCHEMA)


def _words(dice, n, letters=5):
    return " ".join("".join(dice.choice("abcdefghijklmnop") for _ in range(letters)) for _ in range(n))


def test_shared_passages_of_over_50_words_go(spark):
    dice = random.Random(1)
    shared = [_words(dice, 51), _words(dice, 51, letters=2), _words(dice, 40)]
    own = [[_words(dice, 60) for _ in range(2)] for _ in range(6)]
    rows = [(i, f"{own[i][0]} {shared[i // 2]} {own[i][1]}") for i in range(6)]
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_passages(spark, _documents(spark, rows), "").collect()}
    for i in range(4):
        assert shared[i // 2] not in left[i]
        assert left[i].startswith(own[i][0][:-1]) and left[i].endswith(own[i][1][1:])
    assert [left[4], left[5]] == [rows[4][1], rows[5][1]]


def test_only_true_copies_go_where_ids_are_missing_or_shared(spark):
    dice = random.Random(2)
    texts = [_words(dice, 60) for _ in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3])]
    rows += [(8, texts[4]), (9, f"{texts[4]} more"), (None, texts[4]), (7, texts[5]), (3, texts[5]), (None, texts[6])]
    kept = corpus_pipeline.drop_near_copies(spark, _documents(spark, rows), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (3, texts[5]), (0, texts[6])]
    )


def test_replacement_characters_stay_and_cut_characters_go(spark):
    shared = _words(random.Random(3), 60)
    # made up for the test: é and è share their first byte, so the repeat ends inside the second of each
    rows = [(1, f"one \ufffd é{shared}é end"), (2, f"two è{shared}è \ufffd"), (3, "only \ufffd this")]
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_passages(spark, _documents(spark, rows), "").collect()}
    assert left == {1: "one \ufffd é end", 2: "two è \ufffd", 3: "only \ufffd this"}


def _labelled_folder(spark, folder, documents, labels):
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def _corpus(dice):
    """Made-up documents: plain ones, garbage, insults, an exact copy, a near copy, a repeated line and a shared passage."""
    vocabulary = [_words(dice, 1, dice.randint(2, 9)) for _ in range(300)]

    def sentence(n):
        return " ".join(dice.choice(vocabulary) for _ in range(n))

    rows = {i: sentence(90) for i in range(200)}
    rows |= {300 + i: " ".join(f"{w}%%" for w in sentence(90).split()) for i in range(60)}
    rows |= {400 + i: f"{sentence(40)} snargle {sentence(20)} blorkish {sentence(30)}" for i in range(60)}
    rows[500], rows[501] = rows[0], f"{rows[1]} and some more"
    line, passage = sentence(12), sentence(60)
    rows[502], rows[503] = f"{line}\n{rows[502 - 500]} x", f"{sentence(80)}\n{line}"
    rows[504], rows[505] = f"{sentence(70)} {passage} {sentence(70)}", f"{sentence(70)} {passage} {sentence(70)}"
    labels = [(i, int(not 300 <= i < 400), int(400 <= i < 500)) for i in rows if i % 2 and i < 500]
    return rows, labels, line, passage


def test_each_stage_takes_what_it_should_and_leaves_the_rest(spark, tmp_path):
    rows, labels, line, passage = _corpus(random.Random(11))
    schema = "doc_id long, text string, chosen_id long, chosen_key long, chosen_hash long, row string, n_chars long"
    docs = spark.createDataFrame([(k, t, 1, 2, 3, "r", len(t)) for k, t in rows.items()], schema)
    folder = _labelled_folder(spark, tmp_path / "in", docs, labels)
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert {r["doc_id"] for r in good.collect()} == {k for k in rows if not 300 <= k < 500}
    lines = corpus_pipeline.drop_lines(spark, good, folder)
    texts = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert line in texts[502] and line not in texts[503] and (texts[0], texts[500]) == (rows[0], "")
    apart = corpus_pipeline.drop_near_copies(spark, lines, folder)
    kept = {r["doc_id"] for r in apart.collect()}
    assert kept == texts.keys() - {501}
    whole = corpus_pipeline.drop_passages(spark, apart, folder)
    assert all(frame.columns == docs.columns for frame in (good, lines, apart, whole))
    left = {r["doc_id"]: r for r in whole.collect()}
    assert left.keys() == kept
    assert all(passage not in left[k]["text"] and left[k]["n_chars"] == len(left[k]["text"]) for k in (504, 505))
    assert all(left[k]["text"] == rows[k] for k in range(3, 200))


def test_run_packs_what_the_stages_leave(spark, tmp_path):
    rows, labels, _, passage = _corpus(random.Random(12))
    folder = _labelled_folder(spark, tmp_path / "in", _documents(spark, rows.items()), labels)
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    tokens = {rank: token for token, rank in load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).items()}
    texts = {}
    for piece in pieces:
        ids = [int.from_bytes(piece["ids"][i : i + 4], "little") for i in range(0, len(piece["ids"]), 4)]
        texts.setdefault(piece["doc_id"], []).extend(ids)
    assert all(ids[-1] == 0 for ids in texts.values())
    read = {key: b"".join(tokens[i] for i in ids[:-1]).decode() for key, ids in texts.items()}
    assert all(read[k] == rows[k] for k in range(3, 200))
    assert not read.keys() & {*range(300, 500), 501} and passage not in read[504] and read[500] == ""


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_no_documents(spark, tmp_path, name, stage):
    folder = _labelled_folder(spark, tmp_path / "in", _documents(spark, []), [])
    assert stage(spark, _documents(spark, []), folder).count() == 0
