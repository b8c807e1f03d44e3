"""The text jobs on whole tables, against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwise.llm import queries
from cartwise.llm.near_duplicates import among
from cartwise.llm.subwords import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, root) -> list[tuple[int | None, str]]:
    rows = queries.documents(spark, root).select("doc_id", "text").collect()
    return [(row.doc_id, row.text or "") for row in rows]


def same_rows(found, wanted) -> None:
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoded(name: str, text: str, tokenizers={}) -> list[int]:
    if name not in tokenizers:
        tokenizers[name] = Tokenizer.from_file(tokenizer_path(name))
    return tokenizers[name].encode(text, add_special_tokens=False).ids + [1]


def test_token_files_hold_every_id(spark, root, documents):
    start, wanted = 0, []
    for doc, text in sorted(documents, key=lambda d: (d[0] is not None, d[0] or 0, d[1].encode())):
        ids = encoded("word_bpe_49k.json", text)
        wanted.append((doc, start, len(ids), crc(ids)))
        start += len(ids)
    same_rows(queries.token_id_files(spark, root).collect(), wanted)


def test_packed_pieces_cover_every_document_once(spark, root, documents):
    rows = queries.packed_sequences(spark, root).collect()
    texts = {}
    for doc, text in documents:
        texts.setdefault(doc, []).append(encoded("byte_bpe_50k.json", text))
    assert sum(r.length for r in rows) == sum(len(ids) for many in texts.values() for ids in many)
    for r in rows:
        assert any(r.doc_tokens == len(ids) and crc(ids[r.start:r.start + r.length]) == r.ids_crc32
                   for ids in texts[r.doc_id])
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048


def shingles(text: str) -> frozenset:
    words = WORD.findall(text.translate(LOWER))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words \
        else frozenset()


def test_near_duplicate_groups_equal_all_pairs(spark, root, documents):
    if len({doc for doc, _ in documents}) < len(documents):
        documents = [d for d in documents if Counter(x for x, _ in documents)[d[0]] == 1]
    sets = {doc: shingles(text) for doc, text in documents}
    group = {doc: doc for doc in sets}

    def head(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a, b in combinations(sets, 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= 75 * large and \
                100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((head(a), head(b)))
            group[high] = low
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    same_rows(queries.near_duplicates.near_duplicates(frame).collect(),
              [(doc, len(sets[doc]), head(doc), head(doc) == doc) for doc in sets])


def test_variants_of_one_template_lose_no_link(spark):
    """Made-up texts that each take half of a template's paragraphs: many are alike, few enough."""
    rng = np.random.default_rng(3)
    paragraphs = [" ".join(f"w{rng.integers(5000)}" for _ in range(25)) for _ in range(14)]
    texts = ["\n".join(p for p, used in zip(paragraphs, rng.random(14) < 0.55) if used)
             for _ in range(1300)]
    sets = {text: shingles(text) for text in set(texts)}
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = sets[texts[i]], sets[texts[j]]
        if a and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = queries.near_duplicates.near_duplicates(frame).orderBy("doc_id").collect()
    assert len(set(group)) < 1300 and [r.component_id for r in found] == group


def repetition(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_few_texts_besides_the_wanted_ones_are_shuffled(spark):
    # Ids and texts are made up for the test.
    docs = spark.range(-5000, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    wanted = set(range(-5000, 5000, 97))
    found = {r.doc_id: r.text for r in
             among(docs, spark.createDataFrame([(i,) for i in [*wanted, 3 * 97 - 5000]],
                                               "member long")).collect()}
    assert wanted <= set(found)
    assert len(found) <= len(wanted) + 5
    assert all(text == f"text {i}" for i, text in found.items())


def test_repetition_measures(spark, root, documents):
    rows = queries.repetition_rules(spark, root)
    same_rows(rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", "base_failed").collect(),
              [(doc, *repetition(text)) for doc, text in documents])
    assert rows.where("kept and base_failed").count() == 0


def test_language_model_word_scores(spark, root, documents):
    tokens = [(doc, doc is None or zlib.crc32(str(doc).encode()) % 5 == 1,
               [*WORD.findall(text.translate(LOWER)), None]) for doc, text in documents]
    counts = Counter(t for _, held_out, found in tokens if not held_out for t in found)
    total = sum(counts.values())
    norm = math.log10(total + 0.5 * (len(counts) + 1))
    wanted = [(doc, held_out, len(found), sum(t in counts for t in found), total,
               round(sum(math.log10(counts[t] + 0.5) - norm for t in found), 4))
              for doc, held_out, found in tokens]
    rows = queries.language_model_scores(spark, root).collect()
    same_rows([(*r[:5], round(r.base_score, 4)) for r in rows], wanted)
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)


PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_personal(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        double = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_checked_personal_data(spark, root, documents):
    wanted = []
    for doc, text in documents:
        spans = sorted((m.start(), rank, m.end(), kind)
                       for rank, (kind, pattern) in enumerate(PERSONAL.items())
                       for m in re.finditer(pattern, text) if is_personal(kind, m[0]))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        wanted.append((doc, *(sum(s[3] == kind for s in spans) for kind in PERSONAL),
                       hashlib.sha256(listed.encode()).hexdigest()))
    same_rows(queries.personal_data_spans(spark, root).drop("spans").collect(), wanted)


def test_license_phrases(spark, root, documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache",
               ("general", "public", "license"): "gpl"}
    wanted = []
    for doc, text in documents:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items()
                 if tuple(words[i:i + len(phrase)]) == phrase]
        wanted.append((doc, len(words), len(found), found[0][0] if found else None,
                       found[-1][0] if found else None, ",".join(sorted({x for _, x in found}))))
    rows = queries.license_scan(spark, root).collect()
    same_rows([r[:6] for r in rows], wanted)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
               and 0 <= r.score <= 1 for r in rows)


def test_languages_of_documents_not_learned_from(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out and lang_pred <> 'und'")
    both = found.join(queries.documents(spark, sf001).select("doc_id", "lang"), "doc_id") \
        .where("lang is not null")
    assert both.where("lang = lang_pred").count() >= 0.95 * both.count() > 0
