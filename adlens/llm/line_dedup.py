"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

Lines are sets of words.  Each line's words are put in order of rarity.  Two
lines that share enough words share one among their first few, so only this
prefix is joined; the lengths of the lines and the places of the shared word
rule out most pairs before the sets are compared.  So does a bitmap of each
line, in which every word flips one bit: two lines differ in at least as many
words as their bitmaps do in bits.

A common line has many variants that share their prefix.  Each line is first
compared with two lines of each word that many lines share, one of them the
most copied.  Only lines that are still kept are then joined with all others.

Only prefixes are stored and shuffled, and one part of the words is joined
after the other, so that the rows of only one part lie on disk.  The words of
the few lines that pass all this are read from the documents again.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import drop_work_path, new_work_path, shared_root, store

# Frequencies of words are kept as levels in a table of fixed size.  A word takes the level of its slot:
# 0 up to an equal share of all words, and one more for each doubling.
LEVEL_SLOTS = 1 << 18
# Words in the prefixes of more lines than this have two of these lines compared with all others first.
MANY_LINES = 16
# Lines are joined by one of so many parts of the words at a time.
WORD_PARTS = 4
# A line's copies, up to 2047, and this part of its key are packed into one number.
_KEY_PART = (1 << 52) - 1


def _numbers(values: list[int]) -> Column:
    """A constant array, written as text so that the plan holds one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder once and read by all their uses."""
    return store(rows, new_work_path(rows.sparkSession, name))


def _plain(text: Column) -> Column:
    """``text`` in lower case, with a space for each white space but line ends."""
    text = F.lower(text)
    for mark in "\t\v\f\r":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return text


def _words(line: Column) -> Column:
    """Distinct words of a plain line, as 64-bit hashes: with 32 bits, thousands of pairs among ten million words would be alike."""
    # Java splits at a plain character much faster than at a pattern; neighbouring spaces leave empty words.
    hashes = F.transform(F.split(line, " "), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _word_levels(docs: DataFrame, text_col: str) -> Column:
    """Constant table of word frequency levels, shifted to stand before half of a word's hash."""
    words = docs.select(F.explode(F.split(F.replace(_plain(F.col(text_col)), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    slot = F.xxhash64("word").bitwiseAND(LEVEL_SLOTS - 1).cast("int")
    counts = _stored(words.filter("word != ''").groupBy(slot.alias("slot")).agg(F.count("*").alias("n")), "word-counts")
    least = max(2.0, (counts.agg(F.sum("n")).first()[0] or 0) / LEVEL_SLOTS)
    frequent = counts.filter(F.col("n") >= least).select("slot", (F.floor(F.log2(F.col("n") / least)) + 1).alias("level"))
    table = [0] * LEVEL_SLOTS
    for row in frequent.collect():  # at most one row for each slot
        table[row["slot"]] = row["level"] << 32
    return _numbers(table)


def _distinct_lines(lines: DataFrame, levels: Column, percent: int) -> DataFrame:
    """Each distinct line once: its first place, copies, number of words, bitmap, and prefix of its rarest words.

    Half of a word's hash is enough in the prefix: words that share it only add pairs to compare.
    """
    ranked = f"sort_array(transform(words, w -> get(levels, cast(w & {LEVEL_SLOTS - 1} as int)) | (w & 4294967295)))"
    # A partner shares at least percent of this line's words, so one of the others is left to differ.
    length = f"cast(n - ceil(n * {percent} / 100) + 1 as int)"
    prefix = f"transform(slice({ranked}, 1, {length}), w -> cast((w & 4294967295) - 2147483648 as int))"
    # 128 bits in two halves, as a long line would fill 64 of them and be like any other.
    half = "aggregate(words, 0L, (bits, w) -> if((w & 64) = {}, bits ^ shiftleft(1L, cast(w & 63 as int)), bits))"
    bits = F.expr(half.format(0)).alias("bits"), F.expr(half.format(64)).alias("bits2")
    sets = lines.select("key", "place", _words(F.col("text")).alias("words"), levels.alias("levels")).withColumn("n", F.size("words"))
    sets = sets.select("key", "place", F.struct("n", *bits, F.expr(prefix).alias("prefix")).alias("set"))
    found = sets.groupBy("key").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.any_value("set").alias("set"))
    return _stored(found.select("key", "place", "copies", "set.*"), "distinct-lines")


def _by_word(distinct: DataFrame, part: int) -> DataFrame:
    """A row for each word of each line's prefix that belongs to this ``part`` of the words, with its place there."""
    others = [c for c in distinct.columns if c != "prefix"]
    return distinct.select(*others, F.posexplode("prefix").alias("at", "word")).filter(F.pmod("word", F.lit(WORD_PARTS)) == part)


def _joined_by_word(left: DataFrame, right: Callable[[int], DataFrame], condition: str) -> DataFrame:
    """Pairs (a, b) of keys of lines that meet the ``condition`` on ``l`` and ``r``, found for one part of the words after the other."""
    pair = F.least("l.key", "r.key").alias("a"), F.greatest("l.key", "r.key").alias("b")
    found = [
        _stored(_by_word(left, part).alias("l").join(right(part).alias("r"), F.expr(condition)).select(*pair), "word-pairs")
        for part in range(WORD_PARTS)
    ]
    return reduce(DataFrame.union, found)


def _likely_asked(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """``lines`` without most of those whose key isn't ``asked``, so that their texts needn't be shuffled.

    Each asked key sets one of the 64 bits of its slot; there are eight keys to a slot.
    """
    slot = F.pmod("key", F.lit(asked.count() // 8 + 1)).alias("slot")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 58) as int))")
    slots = asked.groupBy(slot).agg(F.bit_or(bit).alias("asked_bits"))
    marked = lines.select("*", slot).join(F.broadcast(slots), "slot")
    return marked.filter(F.col("asked_bits").bitwiseAND(bit) != 0).select(*lines.columns)


def _later_of_similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Key of the later line of each of the ``pairs`` (a, b) whose word sets are similar enough."""
    # Stored, so that Spark knows their size: few keys go to the lines, not all lines to the keys.
    pairs = _stored(pairs.distinct(), "line-pairs")
    asked = _stored(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "asked-lines")
    # Not a semi join, which Spark would move before the filter.
    texts = _likely_asked(lines, asked).join(asked, "key").groupBy("key").agg(F.min("place").alias("place"), F.any_value("text").alias("text"))
    path = new_work_path(lines.sparkSession, "line-words")
    sets = store(texts.select("key", "place", _words(F.col("text")).alias("words")), path)
    both = pairs.join(sets.toDF("a", "a_place", "a_words"), "a").join(sets.toDF("b", "b_place", "b_words"), "b")
    # The same as shared >= percent of the union.
    similar = F.size(F.array_intersect("a_words", "b_words")) * (100 + percent) >= (F.size("a_words") + F.size("b_words")) * percent
    later = F.when(F.col("a_place") > F.col("b_place"), F.col("a")).otherwise(F.col("b"))
    found = _stored(both.filter(similar).select(later.alias("key")).distinct(), "repeated-lines")
    drop_work_path(lines.sparkSession, path)
    return found


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, percent: int = 80) -> DataFrame:
    """Lines with a word whose set of words is similar to that of an earlier line.

    Two lines are similar if the words they share are at least ``percent`` of
    all their words, in lower case and parted by ASCII white space.  Lines are
    ordered by document id, then text, then place.  Returns ``id``,
    ``text_key`` (``xxhash64`` of the text) and ``line`` (from 0).  Null and
    empty texts have no such lines; rows that repeat both id and text count as
    one.
    """
    shared_root(docs.sparkSession)
    # In two steps, so that a line's row doesn't carry the whole text.
    # The outer form spares a check for empty arrays, for which Spark would split each text again.
    split = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.split(_plain(F.col(text_col)), "\n").alias("lines")
    )
    lines = split.select("id", "text_key", F.posexplode_outer("lines").alias("line", "text"))
    lines = lines.filter(F.trim("text") != "").select(F.xxhash64("text").alias("key"), F.struct("id", "text_key", "line").alias("place"), "text")
    distinct = _distinct_lines(lines, _word_levels(docs, text_col), percent)

    # The lengths and bitmaps of two lines must allow them to be similar.
    alike = (
        f"least(l.n, r.n) * 100 >= {percent} * greatest(l.n, r.n)"
        f" AND (bit_count(l.bits ^ r.bits) + bit_count(l.bits2 ^ r.bits2)) * {100 + percent} <= {100 - percent} * (l.n + r.n)"
    )
    # At the first word they share, both must have enough words left.
    enough = f"least(l.n - l.at, r.n - r.at) * {100 + percent} >= {percent} * (l.n + r.n)"

    hub = F.expr(f"least(copies, 2047L) * {_KEY_PART + 1} + (key & {_KEY_PART})")
    often = (
        distinct.select(hub.alias("hub"), F.explode("prefix").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("lines"), F.max("hub").alias("copied"), F.min("hub").alias("any"))
        .filter(F.col("lines") > MANY_LINES)
        .select("word", F.explode(F.array("copied", "any")).alias("hub"))
    )
    hubs = _stored(_stored(often, "frequent-words").join(distinct.select(hub.alias("hub"), "key", "n", "bits", "bits2"), "hub").drop("hub"), "line-hubs")
    searched = distinct.select("key", "n", "bits", "bits2", "prefix")
    first = _joined_by_word(searched, lambda part: hubs, f"l.word = r.word AND l.key != r.key AND {alike}")
    first_found = _later_of_similar(first, lines, percent)

    path = new_work_path(docs.sparkSession, "searched-lines")
    gone = first_found.withColumn("is_gone", F.lit(True))
    searched = store(searched.join(gone, "key", "left").withColumn("gone", F.coalesce("is_gone", F.lit(False))).drop("is_gone"), path)
    not_both_gone = "l.key < r.key AND NOT (l.gone AND r.gone)"
    rest = _joined_by_word(searched, lambda part: _by_word(searched, part), f"l.word = r.word AND {not_both_gone} AND {alike} AND {enough}")
    drop_work_path(docs.sparkSession, path)
    similar = first_found.union(_later_of_similar(rest, lines, percent)).distinct().withColumn("similar", F.lit(True))
    firsts = distinct.select("key", F.col("place").alias("first")).join(similar, "key", "left")
    return (
        lines.select("key", "place")
        .join(firsts, "key")
        .filter(F.col("similar") | (F.col("place") > F.col("first")))
        .select("place.*")
        .distinct()
    )


def remove_repeated_lines(docs: DataFrame, id_col: str, text_col: str, percent: int = 80) -> DataFrame:
    """``docs`` with the lines found by :func:`repeated_lines` taken out of its text.

    A null or empty text stays as it is, and so do lines without words.  Rows
    that repeat both id and text lose the same lines.
    """
    found = repeated_lines(docs, id_col, text_col, percent).groupBy("id", "text_key").agg(F.collect_list("line").alias("gone"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_key"))
    joined = rows.join(found, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")), "left")
    # Split after the join, so that its shuffle holds each text once.
    joined = joined.select("row", "gone", F.when(F.col("gone").isNotNull(), F.split(F.col("row")[text_col], "\n")).alias("lines"))
    # The lines that stay are found by a set, so that very long texts take no more time a line than others.
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(kept)
    return joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
