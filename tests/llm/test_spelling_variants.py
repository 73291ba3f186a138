"""Spelling variants against a search through all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from wattweather.llm import spelling_variants as variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
                     if len(word) >= variants.MIN_LETTERS)
    counts = {word: n for word, n in counts.items() if n >= variants.MIN_COUNT}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= variants.DOMINANCE * counts[word]:
            forms[word] = best
    found = {}
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        found[word] = (forms.get(word), root, counts[word], len(near[word]), counts.get(forms.get(word)))
    return found


def mixed_texts() -> list[str | None]:
    """Invented words: chains of misspellings, anagrams, ties, accents and capitals, and a very long word."""
    words = {"morning": 300, "mornin": 50, "mornim": 9, "mornings": 6, "gnimorn": 7, "éclair": 30, "éclai": 40, "éclairs": 5,
             "ÉCLAIR": 5, "planet": 25, "planer": 25, "planes": 5, "aaaaaaa": 5, "aaaaaaaa": 30, "aaaaaab": 26,
             "x" * 3000: 30, "x" * 2999 + "y": 6, "x" * 3001: 5, "rarely": 4, "short": 90}
    words |= {f"{a}{b}{c}tion{d}": 5 + 30 * (a == "s") for a in "stap" for b in "aeio" for c in "rlnm" for d in ("", "s")}
    return [None, "", "12 -- 34", "Morning's MORNING"] + [" ".join([word] * n) for word, n in words.items()]


@pytest.mark.parametrize("box_words", [20_000, 20])
def test_forms_and_roots(spark, monkeypatch, box_words):
    monkeypatch.setattr(variants, "BOX_WORDS", box_words)
    monkeypatch.setattr(variants, "SAMPLE_PER_BOX", 10)
    texts = mixed_texts()
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    rows = variants.group_spellings(variants.count_words(docs)).collect()
    want = expected(texts)
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in rows} == want
    assert len(rows) == len(want) and any(form for form, *_ in want.values())


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("too few",)], "text string")
    assert variants.group_spellings(variants.count_words(docs)).count() == 0
    assert variants.group_spellings(variants.count_words(docs.limit(0))).count() == 0
