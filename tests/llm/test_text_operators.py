"""The text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import blocks, line_dedup
from adlens.llm.decision_lists import apply_rules, failed_rule, learn, learn_rules
from adlens.llm.decontamination import benchmark_overlap
from adlens.llm.importance_resampling import BUCKET_BITS, kth_largest, resample
from adlens.llm.interpolated_lm import score_texts
from adlens.llm.line_dedup import remove_repeated_lines, repeated_lines
from adlens.llm.minhash import near_duplicates
from adlens.llm.recompression import remove_long_repeats
from adlens.llm.sparse_suffixes import repeated_text
from adlens.llm.url_rules import Rule, judge_urls
from adlens.session import new_work_path, shared_root, store


def _texts() -> list[tuple[int | None, str | None, str]]:
    """Texts with copies, edits, runs, ties and odd rows; the third column clashes with names used inside."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "x" * 40]
    base = [rng.choices(vocabulary, k=90) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t", "one", "a b c", "a b c", "x " * 80, "y " + "x " * 50]
    for i in range(40):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 4])):
            words[rng.randrange(90)] = f"edit{i}"
        cut = rng.randrange(1, 89)
        texts.append(" ".join(words[:cut]) + "\n" + " ".join(words[cut:]))
    return [(i, t, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, block string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("operator", "size"), [(remove_long_repeats, 35), (remove_long_repeats, 5), (repeated_text, 50), (repeated_text, 12)])
def test_repeated_passages(docs, rows, operator, size):
    counts = Counter(tuple(w[i : i + size]) for _, t, _ in rows for w in [_words(t)] for i in range(len(w) - size + 1))
    got = {r.id: r for r in operator(docs, "doc_id", "text", size).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words = _words(text)
        gone = set()
        for k in range(len(words) - size + 1):
            if counts[tuple(words[k : k + size])] > 1:
                gone |= set(range(k, k + size))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert {k for p in got[i].passages for k in range(p.start, p.end)} == gone


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, _ in rows:
        w = _words((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                first[a] = first[b] = min(first[a], first[b])
    got = {r.id: (r.n_shingles, r.component) for r in near_duplicates(docs, "doc_id", "text", 85).collect()}
    assert got == {i: (len(s), first[i]) for i, s in sets.items()}


def test_near_duplicates_within_a_large_loose_group(spark):
    # Made up: 400 versions of one text; two by two they differ from it at the same places, and only those are similar.
    rng = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    texts = []
    for i in range(400):
        places = places if i % 2 else rng.sample(range(5, 195, 10), 4)
        texts.append(" ".join(f"x{i}" if k in places else w for k, w in enumerate(base)))
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in map(str.split, texts)]
    want = list(range(400))
    for a, b in combinations(range(400), 2):
        if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) and want[a] != want[b]:
            low, high = sorted([want[a], want[b]])
            want = [low if x == high else x for x in want]
    assert len(set(want)) > 100
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.id: r.component for r in near_duplicates(frame, "doc_id", "text").collect()} == dict(enumerate(want))


def test_repeated_lines(docs, rows):
    want, seen = set(), []
    for i, text, _ in rows:
        for k, line in enumerate((text or "").split("\n")):
            words = set(_words(line.lower()))
            if words and any(10 * len(words & s) >= 8 * len(words | s) for s in seen):
                want.add((i, k))
            seen.append(words)
    assert {(r.id, r.line) for r in repeated_lines(docs, "doc_id", "text").collect()} == want
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs, "doc_id", "text").collect()}
    for i, text, _ in rows:
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in want)
        assert left[i] == kept


def test_clashing_columns_and_very_long_texts(spark):
    long = "\n".join(f"line {n % 15_000} of a long text number {n % 15_000}" for n in range(30_000))
    names = ["id", "text_key", "gone", "lines", "row", "_id"]
    rows = [(1, long, *names), (2, None, *names), (3, "", *names), (4, "line 7 of a long text number 7\n\nown words", *names)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", *names])
    got = {r.doc_id: r for r in remove_repeated_lines(frame, "doc_id", "text", percent=100).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "\n".join(long.split("\n")[:15_000]), 2: None, 3: "", 4: "\nown words"}
    assert all(tuple(r)[2:] == tuple(names) for r in got.values())


def test_lines_of_different_words_stay(spark):
    # Made up: the two numbers have the same 32-bit hash.
    frame = spark.createDataFrame([(1, "10107603"), (2, "10146540"), (3, "10107603")], "doc_id long, text string")
    assert frame.select(F.hash("text")).distinct().count() == 1
    assert [r["id"] for r in repeated_lines(frame, "doc_id", "text").collect()] == [3]


def test_bitmaps_tell_long_lines_apart(spark):
    rng = random.Random(5)
    # Made up: lines of 170 words each, none like another.
    lines = [(n, n, " ".join(f"w{rng.randrange(10**6)}" for _ in range(170))) for n in range(60)]
    frame = spark.createDataFrame(lines, "key long, place long, text string")
    rows = line_dedup._distinct_lines(frame, line_dedup._numbers([0] * line_dedup.LEVEL_SLOTS), 80).collect()
    bits = [[r[c] % 2**64 for c in r.__fields__ if c.startswith("bits")] for r in rows]
    differ = [sum((x ^ y).bit_count() for x, y in zip(a, b)) for a, b in combinations(bits, 2)]
    # Similar lines of this length differ in at most 37 words.
    assert sum(d <= 37 for d in differ) < len(differ) / 100


def test_stored_steps_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffle_files():
        return {p for folder in folders for p in Path(folder).rglob("shuffle_*.data")}

    before = shuffle_files()
    counts = store(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count(), new_work_path(spark, "counts"))
    assert shuffle_files() <= before
    assert counts.count() == 7


def test_most_lines_that_are_not_compared_are_left_out_before_the_shuffle(spark):
    lines = spark.range(20_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("place"), F.lit("words").alias("text"))
    asked = lines.filter("place % 20 = 0").select("key")
    places = {r["place"] for r in line_dedup._likely_asked(lines, asked).collect()}
    assert places >= set(range(0, 20_000, 20)) and len(places) < 5_000
    assert line_dedup._likely_asked(lines, asked.limit(0)).count() == 0


def test_lines_are_joined_by_one_part_of_the_words_at_a_time(spark):
    prefixes = [(k, [(k * 7919 + i * 104_729) % 1000 - 500 for i in range(5)]) for k in range(200)]
    frame = spark.createDataFrame(prefixes, "key long, prefix array<int>")
    parts = [[tuple(r) for r in line_dedup._by_word(frame, part).collect()] for part in range(line_dedup.WORD_PARTS)]
    assert max(map(len, parts)) < 500
    assert sorted(sum(parts, [])) == [(k, at, word) for k, words in prefixes for at, word in enumerate(words)]


def test_search_for_repeated_lines_stores_less_than_the_text(spark):
    # Made up: lines of 40 random numbers, none like another.
    texts = ["\n".join(" ".join(str(hash((i, k, w)) % 10**6) for w in range(40)) for k in range(10)) for i in range(500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tables = Path(shared_root(spark).removeprefix("file:"), "adlens-work")
    before = set(tables.rglob("*.parquet"))
    assert repeated_lines(frame, "doc_id", "text").count() == 0
    stored = {p for p in tables.rglob("*.parquet") if p not in before}
    lines = [p for p in stored if p.is_file() and p.parent.name.startswith(("distinct-lines", "line-"))]
    assert 0 < sum(p.stat().st_size for p in lines) < sum(map(len, texts)) / 2


def test_benchmark_overlap(spark, docs, rows):
    items = [(1, rows[20][1]), (1, rows[20][1]), (2, "B, c"), (3, None), (4, ""), (None, "one")]
    frame = spark.createDataFrame(items, "item long, text string")
    got = {r.id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in benchmark_overlap(docs, "doc_id", "text", frame, "item", "text").collect()}

    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    for i, text, _ in rows:
        words, hits, found = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hits |= set(range(k, k + size))
                    found |= {item} - {None}
        assert got[i] == (len(words), sorted(hits), sorted(found))


def test_requests_for_counts_take_less_than_their_fingerprints():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**64, 1_000_000, np.uint64))
    asked = blocks.requests(0, keys, [np.ones(len(keys), np.int64)], ranges=4)
    assert sum(len(k.as_py()) for k in asked["keys"]) < 7 * len(keys)
    again = blocks.requests(1, keys[::2], [np.ones(len(keys[::2]), np.int64)], ranges=4)
    tables = [pa.concat_tables([asked.slice(r, 1), again.slice(r, 1)]) for r in range(4)]
    totals = np.concatenate([blocks._sorted_totals(t, 1)[2][0] for t in tables])
    assert (totals == 2 - np.arange(len(keys)) % 2).all()


def test_language_model(docs, rows):
    got = score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 == 1).toPandas().set_index("id")
    counts = Counter(w for i, t, _ in rows if i % 5 != 1 for w in [*_words((t or "").lower()), None])
    n, v = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        tokens = [*_words((text or "").lower()), None]
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert got.base_score[i] == pytest.approx(base)
        assert (got.n_tokens[i], got.n_known[i], got.train_tokens[i]) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
    held_out = got[got.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (got.score < 0).all()


def test_learned_rules_part_labelled_texts(spark):
    rng = random.Random(1)
    good = [(i, " ".join(f"v{rng.randrange(500)}" for _ in range(60)), 1) for i in range(120)]
    bad = [(i, " ".join(f"v{rng.randrange(500)}###" for _ in range(60)), 0) for i in range(200, 260)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    learned = learn(frame, "doc_id", "text", frame, "doc_id", F.col("quality") == 0, F.lit(False))
    verdicts = apply_rules(frame, "text", learned).select("quality", F.col("failed").isNull().alias("kept")).toPandas()
    assert (verdicts.kept == (verdicts.quality == 1)).mean() > 0.97
    assert learn_rules(pd.DataFrame({"words": []}), np.zeros(0, bool)) == []
    assert frame.select(failed_rule([])).distinct().collect()[0][0] is None


def test_rare_words_mark_texts_too(spark):
    # Made up: 50 small groups of foul texts, each with five words of its own.
    rng = random.Random(2)
    plain = [" ".join(f"v{rng.randrange(300)}" for _ in range(40)) for _ in range(500)]
    marks = [" ".join(f"m{i // 5 * 5 + k}" for k in range(5)) for i in range(250)]
    rows = [(i, f"{text} {marks[i]}" if i < 250 else text, int(i < 250)) for i, text in enumerate(plain)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = learn(frame, "doc_id", "text", frame, "doc_id", F.lit(False), F.col("toxic") == 1)
    assert set(learned.words) == {f"m{i}" for i in range(250)}
    verdicts = apply_rules(frame, "text", learned).select("toxic", F.col("failed").isNotNull().alias("failed")).toPandas()
    assert (verdicts.failed == (verdicts.toxic == 1)).all()


def test_resampling(spark, docs):
    values = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 3, 2, 9]], "v double")
    assert [kth_largest(values, "v", k) for k in range(1, 7)] == [9, 5, 3, 3, 2, 1]
    drawn = resample(docs, "doc_id", "text", docs.select("doc_id").filter("doc_id > 20"), 0.5)
    assert drawn.count() == 24
    assert drawn.filter("id < 3").count() == 0  # nothing to weigh


def test_weight_is_the_ratio_of_both_models(spark):
    # Made up: words alone, so that n-grams are words and pairs of neighbours; 1 and 2 are good.
    texts = {1: "a b a", 2: "b", 3: "c c b", 4: "a b a b a b"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    grams = {i: [*t.split(), *zip(t.split(), t.split()[1:])] for i, t in texts.items()}
    raw, good = Counter(g for x in grams.values() for g in x), Counter(grams[1] + grams[2])
    buckets = 1 << BUCKET_BITS

    def share(counts, gram):
        return (counts[gram] + 1) / (counts.total() + buckets)

    drawn = resample(frame, "doc_id", "text", frame.select("doc_id").filter("doc_id < 3"), 1.0)
    want = {i: sum(np.log(share(good, g) / share(raw, g)) for g in x) for i, x in grams.items()}
    assert {r.id: r.log_weight for r in drawn.collect()} == pytest.approx(want)


def test_url_rules(spark):
    urls = [None, "x", "http://A.NET", "http://A.NET/b?c", "a://x.example.net/en/q#f", "http://spam.org/", "s://planet/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page long, url string")
    rules = (Rule("net/", "block"), Rule("example.net/en/", "allow"))
    got = [tuple(r) for r in judge_urls(pages, "page", "url", rules, ["*spam**"]).orderBy("id").collect()]
    assert got == [
        (0, "", "", None, "allow"),
        (1, "", "", None, "allow"),
        (2, "a.net", "", None, "allow"),
        (3, "a.net", "/b", "net/", "block"),
        (4, "x.example.net", "/en/q", "example.net/en/", "allow"),
        (5, "spam.org", "/", None, "block"),
        (6, "planet", "/x", None, "allow"),
    ]


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (
        remove_long_repeats(none, "doc_id", "text"), near_duplicates(none, "doc_id", "text"),
        repeated_lines(none, "doc_id", "text"), score_texts(none, "doc_id", "text", F.lit(False)),
        benchmark_overlap(none, "doc_id", "text", docs, "doc_id", "text"), resample(none, "doc_id", "text", none.select("doc_id"), 0.5),
    ):
        assert found.count() == 0
