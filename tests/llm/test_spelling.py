"""Spelling variants, compared with a plain search of all pairs of words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from almanac.llm.spelling import spelling_variants

DOCUMENTS = "text string, word long, n string"


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int]) -> dict:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found_variants(spark, texts):
    rows = spelling_variants(spark.createDataFrame([(t, 1, "other") for t in texts], DOCUMENTS)).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_a_search_of_all_pairs(spark):
    draw = random.Random(2)
    counts = Counter()
    for _ in range(700):  # three letters only, so that runs of one letter and many neighbours occur
        counts["".join(draw.choice("aaéb") for _ in range(draw.randrange(4, 8)))] += draw.choice([1, 2, 3, 9, 40])
    texts = [" ".join([word] * n) for word, n in counts.items()]
    assert found_variants(spark, texts) == plain_variants(counts)


def test_forms_are_followed_to_the_most_frequent_word(spark):
    counts = {"abcdefgh": 400, "abcdefg": 200, "abcdef": 100, "abcde": 50, "vwxyz": 3}
    found = found_variants(spark, [" ".join([w.upper()] * n) for w, n in counts.items()])
    assert found["abcde"] == ("abcdef", "abcdefgh", 50, 1, 100)
    assert found["vwxyz"] == (None, "vwxyz", 3, 0, None)


def test_null_empty_and_empty_tables(spark):
    assert found_variants(spark, [None, "", "12 -- 3", "seven-seven SEVEN"]) == {"seven": (None, "seven", 3, 0, None)}
    assert found_variants(spark, []) == {}
