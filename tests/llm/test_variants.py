"""Spelling variants against brute force."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

from cartwise.llm import queries, variants

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    counts: Counter[str] = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            chance = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if chance % 97 == 0:
                word = word[:chance % len(word)] + word[chance % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {word: set() for word in counts}
    gaps = {}
    for word in counts:
        for i in range(len(word)):
            shorter = word[:i] + word[i + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
            gaps.setdefault((shorter, i), set()).add(word)
    for alike in gaps.values():
        for word in alike:
            near[word] |= alike - {word}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if counts[o] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w)))
                   for w, n in counts.items()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_equal_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = queries.documents(spark, root).select("doc_id", "text").collect()
    found = queries.spelling_variants(spark, root).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "Banana banana bananas " * 3), (4, "banana, BANANA x" * 5),
            (4, "éclairs éclair éclair's " * 4), (5, "a" * 100_000 + " 中文中文中文 ÷÷÷÷÷ ") ] * 3
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n int")
    found = variants.spelling_variants(docs).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)
    assert variants.spelling_variants(docs.limit(0)).collect() == []


def test_every_near_pair_is_found_from_one_side():
    words = ["stone", "stones", "store", "tone", "notes", "shone", "stonee", "étone", "stoné"]
    for a in words:
        for b in words:
            sides = variants.leads(a, b) + variants.leads(b, a)
            short, long = sorted((a, b), key=len)
            cut = {long[:i] + long[i + 1:] for i in range(len(long))}
            swapped = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            assert sides == (swapped or (len(long) == len(short) + 1 and short in cut))


def test_a_trie_with_full_branches_finds_the_same(spark, monkeypatch):
    monkeypatch.setattr(variants, "PART_WORDS", 3)
    names = [f"{a}{b}{c}st" for a in "abe" for b in "aeo" for c in "rst"]
    words = spark.createDataFrame([(w, 10 + i) for i, w in enumerate(names)], "word string, n long")
    found = {r.word: r.n_near for r in variants.near_words(words).collect()}
    assert found == {w: sum(sum(x != y for x, y in zip(w, o)) == 1 for o in names) for w in names}
