"""Array code against brute force, on small texts made up for these tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwise.llm import (
    extraction, licenses, minhash, packing, repetition, scoring, subwords,
)
from cartwise.llm.decontamination import Items, find_leaks
from cartwise.llm.language_id import Network

TEXTS = [None, "", "  \n ", "one", "a b c d e", "x y z " * 20, "It's  a TEST,\n\nwith é à — 中文   ok.",
         "alpha beta gamma delta epsilon zeta eta theta iota kappa " * 2 + "end", "a" * 3000 + " b"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_subword_ids_equal_the_tokenizers(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, counts = subwords.SubwordEncoder(subwords.read_tokenizer(path)).encode(pa.array(TEXTS))
    tokenizer = Tokenizer.from_file(path)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [
        tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_common_words_are_encoded_once(name, monkeypatch):
    """Made-up texts: two words in all of them, and more other words than are remembered."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    coder, tokenizer = subwords.SubwordEncoder(subwords.read_tokenizer(path), 40), \
        Tokenizer.from_file(path)
    encoded, encode_pieces = [], coder.encode_pieces
    monkeypatch.setattr(coder, "encode_pieces", lambda pieces: (
        encoded.extend(pieces), encode_pieces(pieces))[1])
    for number in range(30):
        others = " ".join(f"w{chr(97 + number % 26)}{chr(97 + i)}{'z' * (number // 26)}"
                          for i in range(15))
        text = f"so common words {others} J\u030c A\u0301 \u00c9T\u00c9 Common\nwords\tSO"
        ids, _ = coder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoded.count(b" common") == encoded.count(b" words") == 1
    assert (b"\nwords" in encoded) == (b" Common" in encoded) == (name == "byte_bpe_50k.json")


def _repeats(text: str | None) -> tuple[int, int, int]:
    words = (text or "").encode().split()
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= 8:
                longest = max(longest, n)
                covered |= {*range(i, i + n), *range(j, j + n)}
    return len(words), len(covered), longest


def test_repeated_substrings_equal_brute_force():
    found = repetition.measure(pa.array(TEXTS))
    assert [tuple(int(found[c][i]) for c in ("n_words", "n_covered", "longest_repeat"))
            for i in range(len(TEXTS))] == [_repeats(t) for t in TEXTS]


def test_signatures_agree_as_often_as_sets_overlap():
    words = [f"w{i}" for i in range(2000)]
    values, bounds = minhash.shingle_sets(pa.array([" ".join(words), " ".join(words[:1600])]))
    signature = minhash.signatures(values, bounds, bins=2000)
    keys = minhash.band_keys(signature, rows=1)
    assert abs((keys[0] == keys[1]).mean() - 0.8) < 0.05


def test_differencing_fills_windows_evenly():
    sizes = np.random.default_rng(1).integers(1, 512, 1500)
    window_of = packing.balanced_windows(sizes)
    sums = np.bincount(window_of, sizes)
    assert sums.max() <= packing.CAPACITY
    assert sizes.sum() > 0.97 * packing.CAPACITY * len(sums)


def test_leaks_are_found_in_any_order():
    item = " ".join(f"t{i}" for i in range(40))
    moved = " ".join(["start", *item.split()[20:], "between", *item.split()[:20]])
    items = Items.of([1, 2], [item, "too short"])
    found = find_leaks(pa.array([moved, item[:60], None, "too short", "clean text of some words"]),
                       items)
    assert list(found) == [0] and found[0][0]["coverage"] == 1.0


def test_network_gradients_equal_differences():
    network = Network.new(["a", "b"], hidden=3)
    random = np.random.default_rng(2)
    codes, labels = random.integers(0, 9, (5, 4)), np.array([0, 1, 1, 0])

    def loss() -> float:
        return -np.log(network.probabilities(codes)[:, np.arange(4), labels]).mean()

    network.recurrent[0] = network.recurrent[0].astype(float)
    gradient = network.gradients(codes, labels)[2][1, 2]
    network.recurrent[0][1, 2] += 0.01
    above = loss()
    network.recurrent[0][1, 2] -= 0.02
    assert gradient == pytest.approx((above - loss()) / 0.02, rel=0.05, abs=1e-5)


def test_article_text_without_the_rest_of_the_page():
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=a>Home</a></ul></nav>"
            "<article><h1>Title</h1><p>First, a long\n paragraph &amp; more of it.<p>Second, also "
            "with words; enough.</article><div class='comments'><p>Nice, very nice, thanks.</div>"
            "<script>var t='</p>';</script></body></html>")
    assert extraction.main_text(page) == (
        "Title\n\nFirst, a long paragraph & more of it.\n\nSecond, also with words; enough.")
    assert extraction.main_text(None) == extraction.main_text("") == ""


def test_license_expressions_and_phrases():
    assert licenses.parse("(MIT OR GPL-3.0) AND Apache-2.0") == ({"mit", "gpl", "apache"}, 1.0)
    assert licenses.parse("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, 0.3)
    assert licenses.parse("(MIT AND")[0] == {"mit"}
    text = "See MIT-License; the Apache License, or the MIT license."
    found = licenses.scan(text, licenses.phrase_automaton())
    assert found[:5] == (len(re.findall(r"\w+", text)), 3, 1, 8, "apache,mit")
    assert licenses.scan(None, licenses.phrase_automaton()) == (0, 0, None, None, "", "", 0.0)


def test_shared_blocks_score_like_single_windows():
    random = np.random.default_rng(5)
    words = scoring.Vocabulary.of(random.integers(0, 1000, 3000))
    counts = np.array([1, 15, 16, 17, 40, 3000])
    ids = random.integers(0, 3000, counts.sum())
    model = scoring.Attention()
    wanted = []
    for text in np.split(ids, np.cumsum(counts)[:-1]):
        inputs = [scoring.NOTHING] * scoring.HALF + [scoring.START, *words.inputs[text[:-1]]]
        total = 0
        for start in range(0, len(text), scoring.HALF):
            window = inputs[start:start + 2 * scoring.HALF]
            window += [scoring.NOTHING] * (2 * scoring.HALF - len(window))
            chances = model.forward(np.array([window]))[0][0]
            total += sum(np.log10(chances[i, words.classes[one]]) + words.shares[one]
                         for i, one in enumerate(text[start:start + scoring.HALF]))
        wanted.append(total)
    assert np.allclose(scoring.log_probabilities(ids, counts, model, words), wanted, rtol=1e-4)


def test_training_learns_from_every_window():
    random = np.random.default_rng(7)
    words = scoring.Vocabulary.of(random.integers(0, 1000, 3000))
    counts = np.array([1, 17, 9000])
    blocks = scoring.Blocks.of(random.integers(0, 3000, counts.sum()), counts, words)
    model = scoring.Attention()
    seen, gradients = [], model.gradients
    model.gradients = lambda inputs, targets: (
        seen.extend(np.hstack([inputs, targets]).tolist()), gradients(inputs, targets))[1]
    scoring.Training(model).learn(blocks)
    wanted = [[*blocks.inputs[at - 1], *blocks.inputs[at], *blocks.classes[at]]
              for at in blocks.scored]
    assert len(wanted) == 1 + 2 + 563
    assert sorted(seen) == sorted(wanted)
