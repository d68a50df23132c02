"""Spelling variants against a plain-Python statement of which words are one letter apart."""

import random
import re
from collections import Counter

from stratus.llm import spelling


def stated(texts, min_letters=5, min_count=3):
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    found = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in found.items() if len(w) >= min_letters and k >= min_count}

    def apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    near = {w: [v for v in n if apart(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))


def test_variants_of_words(spark):
    rng, words = random.Random(4), ["harbour", "harbours", "éclair", "ÉCLAIR", "aabbcc", "market", "x" * 3000, "short", "naïveté"]
    pool = []
    for word in words:
        pool += [word] * rng.randint(6, 60)
        for _ in range(12):
            k, letter = rng.randrange(min(len(word), 12)), rng.choice("abcéz")
            pool += [rng.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]])] * rng.randint(1, 9)
    rng.shuffle(pool)
    texts = [None, "", "12 漢字 . abc", *(" ".join(pool[k::7]) for k in range(7)), "Market-market_MARKET"]
    rows = [(t, "w", k) for k, t in enumerate(texts)] + [(texts[-1], "w", 1)]
    docs = spark.createDataFrame(rows, "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs)
    assert sorted(tuple(r) for r in found.collect()) == sorted(stated([*texts, texts[-1]]), key=lambda r: r[0])
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_chains_of_forms_end_at_their_root(spark):
    words = ["a" * k + "b" * (12 - k) for k in range(12)]  # each one letter from the next
    docs = spark.createDataFrame([(" ".join(w for k, w in enumerate(words) for _ in range(3 * 2 ** k)),)], "text string")
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert all(found[a].form == b for a, b in zip(words, words[1:])) and {r.root for r in found.values()} == {words[-1]}


def test_crowded_filters_lose_no_pair(spark, monkeypatch):
    rng = random.Random(6)
    docs = spark.createDataFrame([(" ".join(rng.choice("abcde") + rng.choice("xyz") + "word" + rng.choice("abc") for _ in range(900)),)], "text string")
    expected = {tuple(r) for r in spelling.spelling_variants(docs).collect()}
    monkeypatch.setattr(spelling, "MAX_BLOCKS", spelling.LENGTHS + 1)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
