"""Fill-in-the-middle examples against plain Python and against SQL."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from lakemap.llm import queries
from lakemap.llm.infill import fill_in_middle, restore


def _expected(key, text, plain_percent=10, suffix_first_percent=20):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 100 - plain_percent:
        return key, len(text), "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first_percent:
        return key, len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_python_and_restore_exactly(spark):
    dice = random.Random(5)
    letters = "ab \n\r\u2028é漢👍\U0001f3fd$\\1<PSM"
    texts = [None, "", " ", "a", "x<P>y", "<", "<S", "$1\\", "👍" * 256, "ab\n" * 100_000]
    texts += ["".join(dice.choice(letters) for _ in range(dice.choice([3, 30, 255, 257, 900]))) for _ in range(300)]
    rows = [(i // 2 if i % 50 else None, t, "x", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    made = fill_in_middle(docs)
    got = made.select("*", restore(F.col("example"), F.col("form")).alias("text")).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(_expected(key, text) for key, text, _, _ in rows)
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((key, text or "") for key, text, _, _ in rows)


def test_units_may_be_words(spark):
    docs = spark.createDataFrame([(i, "one two  three four. five") for i in range(40)], "doc_id long, text string")
    made = fill_in_middle(docs, plain_percent=0, suffix_first_percent=0, unit=r"\w+\s*")
    for row in made.collect():
        assert row["n_units"] == 4  # a dot is no unit
        prefix, suffix, middle = re.fullmatch("<P>(.*)<S>(.*)<M>(.*)", row["example"]).groups()
        assert prefix + middle + suffix == "one two  three four. five"
        assert len(prefix.split()) == row["prefix_units"] and len(middle.split()) == row["middle_units"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder):
    con = duckdb.connect()
    files = f"{data_root}/{folder}/documents.parquet"
    spark.read.parquet(files).createOrReplaceTempView("given")
    documents = spark.table("given").toPandas()
    con.register("documents", documents)
    got = queries.infill_examples(spark, f"{data_root}/{folder}")
    expected = con.sql(f"SELECT {', '.join(got.columns)} FROM ({queries.INFILL_EXAMPLES_SQL})").fetchall()
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
