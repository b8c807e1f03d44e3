"""SimHash groups against plain Python, on made-up fingerprints and on whole tables."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cartwise.llm import queries, simhash

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes: list[int], keys: list[int]) -> list[int]:
    """Smallest key that each code reaches over steps of four bits, by comparing all pairs."""
    distinct, of = np.unique(np.array(codes, np.uint64), return_inverse=True)
    root = np.arange(len(distinct))
    for i, code in enumerate(distinct):
        near = root[np.bitwise_count(distinct ^ code) <= 4]
        root[np.isin(root, near)] = near.min()
    least = {r: min(k for k, c in zip(keys, root[of]) if c == r) for r in set(root)}
    return [least[r] for r in root[of]]


@pytest.mark.parametrize("flips, length", [(2, 4096), (3, 64), (4, 200)])
def test_families_of_near_codes_are_connected_across_stretches(spark, flips, length):
    rng = np.random.default_rng(flips)
    families = [base ^ np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (150, flips), dtype=np.uint64), axis=1)
        for base in rng.integers(0, 2 ** 64, 12, dtype=np.uint64)]
    codes = np.unique(np.concatenate([*families, rng.integers(0, 2 ** 64, 300, dtype=np.uint64)]))
    signed = codes.view(np.int64).tolist()
    nodes = spark.createDataFrame([(code,) for code in signed], "node long")
    found = dict(map(tuple, simhash.connected_nodes(nodes, length).collect()))
    assert [found.get(code, code) for code in signed] == components(codes.tolist(), signed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_equal_all_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = queries.documents(spark, root).select("doc_id", "text").collect()
    codes = [fingerprint(row.text) for row in rows]
    groups = components(codes, [row.doc_id for row in rows])
    assert sorted(map(tuple, queries.fingerprint_groups(spark, root).collect())) == sorted(
        (row.doc_id, f"{code:016x}", group) for row, code, group in zip(rows, codes, groups))


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d e", 1), (3, "", 1), (2, None, 1), (9, "A b\tc  d e", 1), (7, "a b c d e", 1),
         (7, "other words here", 1), (5, "x " * 200_000, 1)],
        "doc_id long, text string, node long")
    found = {(r.doc_id, r.fingerprint): r.component_id for r in
             simhash.simhash_groups(docs).collect()}
    same, none = f"{fingerprint('a b c d e'):016x}", "0" * 16
    assert found == {(None, same): None, (3, none): 2, (2, none): 2, (9, same): 7, (7, same): 7,
                     (7, f"{fingerprint('other words here'):016x}"): 7,
                     (5, f"{fingerprint('x x x x'):016x}"): 5}
    assert simhash.simhash_groups(docs.limit(0)).collect() == []
