"""Text statistics and URL rules against plain versions, on random rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from adlens.llm.text_statistics import COUNTS, text_counts
from adlens.llm.url_rules import Rule, judge_urls

WORD = r"[^\x20\x09-\x0D]+"


def _counts(text: str, listed: set[str]) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {k + j for k, w in enumerate(windows) if w in often for j in range(8)}
    plain = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(set(words)), len(re.findall("[A-Z]", text)), sum(w in listed for w in plain),
    )


def test_counts(spark):
    rng = random.Random(5)
    parts = ["a", "B", "é#", "<ß>", "foul", "Foul!", "x" * 30, "\u3000", "\x1c", "中文"]
    texts = [None, "", " \n\t\n", "a", "a\n\na\n \na ", "\r\na\x0b\na"]
    for _ in range(150):
        some = rng.sample(parts, rng.randint(1, 6))
        texts.append("".join(rng.choice(some) + rng.choice([" ", " ", "\n", "\t", "  "]) for _ in range(rng.randint(0, 60))))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r[c] for c in COUNTS) for r in text_counts(frame, "text", ["foul", "a"]).collect()}
    assert got == {i: _counts(t or "", {"foul", "a"}) for i, t in enumerate(texts)}


def test_longest_url_rule_wins(spark):
    rules = [Rule("net/", "block"), Rule("a.net/en/", "allow"), Rule("b.a.net/", "block"), Rule("org/fr/", "allow"), Rule("a.org/", "block")]
    rng = random.Random(6)
    hosts = ["net", "a.net", "A.NET", "b.a.net", "xa.net", "org", "a.org", "a.net.org", "internet", ""]
    ends = ["", "/", "/en/", "/en", "/fr/x?y=/en/", "?/en/", "#/fr/", "/fr/#a", "/EN/"]
    urls = [None, "", "a.net/en/", "://", *(f"{rng.choice(['http', '', 'x://y'])}://{h}{e}" for h in hosts for e in ends)]

    def judge(url):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = []
        for rule in rules:
            name, slash, start = rule[0].partition("/")
            if f".{host}".endswith(f".{name}") and path.startswith(slash + start):
                fits.append((len(rule[0]), rule))
        best = max(fits)[1] if fits else (None, "allow")
        return host, path, best[0], best[1]

    pages = spark.createDataFrame(list(enumerate(urls)), "page long, url string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, "page", "url", rules, []).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
