"""Removes lines that an earlier line of the corpus already says, up to one word.

Two lines are one word apart if a word is changed, added or left out.  Then
they agree once each leaves out at most one word, so every line is entered
under a hash of itself and of each variant that lacks one word, and equal
hashes meet.  Lines that lack the same word number are all one word apart from
each other, and from the line that is the variant itself, so each needs only
the earliest of them; no pairs within a group are listed.

Most lines have no such partner.  Lines one word apart agree in their first or
in their last words, so only lines that share either with another are varied.

Everything is built-in DataFrame functions.  Texts only move if they hold lines
in question or lines to drop; a filter of fixed size tells most others apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemap.llm.sift import sieve, with_partner_chance
from lakemap.session import materialize

MIN_WORDS = 5  # in shorter lines one word makes all the difference, so only their exact repeats go
# Thai and Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _half_hashes(words: Column) -> Column:
    """Hashes of the first and of the last words, as many as the power of two that is a quarter to half of them.

    A line one word longer may take twice as many; it then also enters what
    the shorter line takes.
    """
    n = F.size(words)

    def ends(count: Column) -> list[Column]:
        return [F.xxhash64(F.lit(0), F.slice(words, 1, count)), F.xxhash64(F.lit(1), F.slice(words, n - count + 1, count))]

    taken = F.call_function("shiftleft", F.lit(1), (F.floor(F.log2(n)) - 1).cast("int"))
    half_of_it = F.greatest(F.shiftright(taken, 1), F.lit(1))
    return F.when(n == 2 * taken, F.array(*ends(taken), *ends(half_of_it))).otherwise(F.array(*ends(taken)))


def _lines(rows: DataFrame, min_words: int) -> DataFrame:
    """Every line that is not blank: key, text_hash, line number, words, their hash, and whether it is long enough to vary.

    Each character of a script without spaces is a word; as real words there
    have about two, such lines need twice as many.
    """
    spaced = F.array_remove(F.split("says", " "), "")
    parted = F.when(
        F.octet_length("says") > F.char_length("says"), F.regexp_replace("says", UNSPACED, " $0 ")
    ).otherwise(F.col("says"))
    words = F.array_remove(F.split(parted, " "), "")
    n = F.size("words")
    return (
        rows.select("key", "text_hash", F.posexplode(F.split("text", "\n")).alias("line", "says"))
        .where(F.col("says").rlike(r"[^\s\p{Z}]"))
        # exploding a single value has it computed once, not in every expression that uses it
        .select("key", "text_hash", "line", "says", F.explode(F.array(words)).alias("words"))
        .withColumn("varies", (n >= 2 * min_words) | ((n >= min_words) & (F.size(spaced) >= min_words)))
        .drop("says")
        .withColumn("line_hash", F.xxhash64("words"))
    )


def _variants(lines: DataFrame) -> DataFrame:
    """(variant, lacks, line_hash): each line's hash without its word number ``lacks``; 0 is the whole line.

    A sequence's hash is the exclusive or of hashes of its words with their
    numbers.  Behind a missing word the numbers fall by one, so running totals
    of both numberings give all variants of a line in one pass.
    """
    line = Window.partitionBy("line_hash")
    so_far = line.orderBy("number")
    numbered = lines.select("line_hash", F.posexplode("words").alias("number", "word")).select(
        "line_hash",
        "number",
        F.xxhash64("number", "word").alias("here"),
        F.xxhash64(F.col("number") - 1, "word").alias("moved"),
    )
    totals = numbered.select(
        "line_hash",
        "number",
        F.bit_xor("here").over(line).alias("whole"),
        F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here")).alias("before"),
        F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(so_far)).alias("behind"),
    )
    each = F.struct(F.col("before").bitwiseXOR(F.col("behind")).alias("variant"), (F.col("number") + 1).alias("lacks"))
    whole = F.struct(F.col("whole").alias("variant"), F.lit(0).alias("lacks"))
    entries = F.when(F.col("number") == 0, F.array(whole, each)).otherwise(F.array(each))
    return totals.select("line_hash", F.inline(entries))


def _without(words: Column, number: Column) -> Column:
    """``words`` without the word of that number (from 1); all of them for 0."""
    rest = F.concat(F.slice(words, 1, F.greatest(number - 1, F.lit(0))), F.slice(words, number + 1, F.size(words)))
    return F.when(number == 0, words).otherwise(rest)


def _near_lines(lines: DataFrame) -> DataFrame:
    """line_hash of each of ``lines`` (line_hash, place, words) that is one word apart from an earlier one."""
    every = materialize(_variants(lines))
    met = (
        every.groupBy("variant")
        .agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("most"))
        .where("least < most")
        .select("variant")
    )
    variants = materialize(every.join(met, "variant").join(lines.select("line_hash", "place"), "line_hash"))
    lacking = (
        variants.where("lacks > 0")
        .groupBy("variant", "lacks")
        .agg(F.min(F.struct("place", "line_hash", "lacks")).alias("same"), F.count(F.lit(1)).alias("n"))
    )
    whole = variants.where("lacks = 0").select("variant", F.struct("place", "line_hash", "lacks").alias("other"))
    alike = lacking.where("n > 1").select("variant", "lacks", F.col("same").alias("other"))
    pairs = (
        variants.join(alike, ["variant", "lacks"])
        .unionByName(variants.where("lacks > 0").join(whole, "variant"))
        .unionByName(
            variants.where("lacks = 0").join(
                lacking.groupBy("variant").agg(F.min("same").alias("other")), "variant"
            )
        )
        .where(F.col("other.place") < F.col("place"))
        .select("line_hash", "lacks", "other")
    )
    other_words = lines.select(F.col("line_hash").alias("other_hash"), F.col("words").alias("other_words"))
    return (
        pairs.join(lines.select("line_hash", "words"), "line_hash")
        .join(other_words, F.col("other.line_hash") == F.col("other_hash"))
        .where(_without(F.col("words"), F.col("lacks")) == _without(F.col("other_words"), F.col("other.lacks")))
        .select("line_hash")
        .distinct()
    )


def _fetched(rows: DataFrame, asked: DataFrame, min_words: int) -> DataFrame:
    """(line_hash, place, words) of the lines ``asked`` for by hash and place."""
    documents = (
        asked.groupBy("place.key", "place.text_hash")
        .agg(F.collect_set("place.line").alias("asked_lines"))
        .withColumnsRenamed({"key": "asked_key", "text_hash": "asked_hash"})
    )
    sifted = with_partner_chance(rows, sieve(documents, "asked_key", "asked_hash"), "key", "text_hash").where("maybe")
    same = F.col("key").eqNullSafe(F.col("asked_key")) & (F.col("text_hash") == F.col("asked_hash"))
    return (
        _lines(sifted.join(documents, same), min_words)
        .select("line_hash", F.struct("key", "text_hash", "line").alias("place"), "words")
        .join(asked.select("line_hash", "place"), ["line_hash", "place"])
        .dropDuplicates(["line_hash"])
    )


def drop_repeated_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every document with its text after the lines said earlier are gone: (key, text, n_lines, n_removed).

    Columns named in ``carry`` come along in a struct ``carried``.

    Lines are in order of document key, then line number.  A line goes if an
    earlier line has the same words, parted by spaces, or is one word apart; so the
    earliest of a chain of such lines stays.  Lines of fewer than
    ``min_words`` words only go if an earlier line has the same words, and
    blank lines stay.  In scripts without spaces every character is a word, and
    ``min_words`` counts double.  A null text is empty and has one line; a
    null key comes first; rows repeated whole are one document and keep the
    same lines.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    with_all = documents.select(
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *carried
    ).withColumn("text_hash", F.xxhash64("text"))
    rows = with_all.select("key", "text", "text_hash")
    place = F.struct("key", "text_hash", "line").alias("place")
    said = materialize(
        _lines(rows, min_words).select(
            "key", "text_hash", "line", "line_hash", F.when(F.col("varies"), _half_hashes(F.col("words"))).alias("halves")
        )
    )
    halves = said.select("line_hash", F.explode("halves").alias("half"))
    shared = (
        halves.groupBy("half")
        .agg(F.min("line_hash").alias("least"), F.max("line_hash").alias("most"))
        .where("least < most")
        .select("half")
    )
    asked = halves.join(shared, "half").select("line_hash").distinct().withColumn("asked", F.lit(True))
    copied = said.groupBy("line_hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    marked = materialize(
        said.select("line_hash", place).join(copied.join(asked, "line_hash", "full"), "line_hash")
    )
    firsts = materialize(
        marked.groupBy("line_hash").agg(F.min("place").alias("place"), F.first("asked").alias("asked"))
    )
    near = _near_lines(materialize(_fetched(rows, firsts.where("asked"), min_words))).withColumn("near", F.lit(True))
    removed = materialize(
        marked.select("line_hash", "place")
        .join(firsts.select("line_hash", F.col("place").alias("first")), "line_hash")
        .join(near, "line_hash", "left")
        .where(F.coalesce("near", F.lit(False)) | (F.col("place") != F.col("first")))
        .groupBy("place.key", "place.text_hash")
        .agg(F.collect_set("place.line").alias("gone"))
        .withColumnsRenamed({"key": "gone_key", "text_hash": "gone_hash"})
    )
    sifted = with_partner_chance(with_all, sieve(removed, "gone_key", "gone_hash"), "key", "text_hash")
    same = F.col("key").eqNullSafe(F.col("gone_key")) & (F.col("text_hash") == F.col("gone_hash"))
    changed = sifted.where("maybe").join(removed, same, "left").drop("gone_key", "gone_hash")
    untouched = sifted.where("not maybe").withColumn("gone", F.lit(None).cast("array<int>"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("gone", i))
    return changed.unionByName(untouched).select(
        F.col("key").alias(key),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
        *(["carried"] if carry else []),
    )
