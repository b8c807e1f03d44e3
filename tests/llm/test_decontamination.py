"""Benchmark items that share stock phrases with documents."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from cartwise.llm import decontamination


def test_stock_phrases_cost_little_and_hide_no_leak():
    """Made-up items that all begin alike; one document holds the second half of one first."""
    rng = np.random.default_rng(4)
    stock = "which of the following is "
    items = [stock + " ".join(f"w{rng.integers(10**6)}" for _ in range(40)) for _ in range(2000)]
    words = items[77].split()
    moved = " ".join(words[20:] + ["and", "then"] + words[:20])
    texts = pa.array([stock + "not true", None, "", moved])
    start = time.monotonic()
    found = decontamination.find_leaks(
        texts, decontamination.Items.of([f"item {i}" for i in range(len(items))], items))
    assert {text: [leak["item_id"] for leak in own] for text, own in found.items()} == {3: ["item 77"]}
    assert time.monotonic() - start < 10
