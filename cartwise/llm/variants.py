"""Spelling variants: each word of a corpus with the more frequent word it stands for.

1. Each task counts the words of its texts, so that only distinct words are shuffled.
2. The letters fall into groups. A word's counts of these groups, one after another, are its
   path in a trie. One edit that turns a word into a longer or equally long one adds to one
   group and takes from one at most. So a search from each word, depth first, that may spend
   one surplus and then one deficit passes every pair of near words, and each just once.
3. The upper levels of the trie divide the work: a word goes to its own branch as a leaf, and
   to every branch that its budget reaches as a search, which goes on there with what is left.
   In full branches the leaves and the searches are both divided into parts, and each part of
   the leaves meets each part of the searches in a trie of its own.
4. The words on the leaves reached are compared letter by letter.

Defined results: a null text has no words; a null ``doc_id`` counts as an empty text where
letters are dropped; rows may repeat and count as often as they occur; an empty table gives
no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

# Latin-1 bytes of letters, A-Z in lower case; what stands between words becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32
                for c in range(256))
# Of so many runs, one has a letter dropped: spelling mistakes whose right form is known.
DROP_EVERY = 97
MIN_LETTERS, MIN_COUNT = 5, 3
# A form is at least so many times as frequent as the word that it stands for.
FORM_RATIO = 2

# Groups of one letter, common ones first, since they tell most words apart; then the rest.
SINGLE_LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
OTHER_GROUPS = 6
GROUP = {letter: i for i, letter in enumerate(SINGLE_LETTERS)} | {
    chr(c): len(SINGLE_LETTERS) + c % OTHER_GROUPS for c in range(0xC0, 0x100)}
LEVELS = len(SINGLE_LETTERS) + OTHER_GROUPS
# Levels of the trie that divide the work, words of a part, and words of a leaf.
UPPER_LEVELS = 3
PART_WORDS = 20_000
LEAF_WORDS = 8
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000


def count_words(docs: DataFrame) -> DataFrame:
    """Words of all texts with at least MIN_LETTERS letters and MIN_COUNT occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                count_text(total, "" if key is None else str(key), text.as_py() or "")
                if len(total) > COUNTED_WORDS:
                    yield _counted(total)
                    total.clear()
        yield _counted(total)

    return (docs.select("doc_id", F.col("text").cast("string"))
            .mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def count_text(total: Counter[bytes], key: str, text: str) -> None:
    """Add the words of a text, some with a letter dropped, to ``total``."""
    words = text.encode("latin-1", "replace").translate(LETTERS).split()
    total.update(words)
    seed = zlib.crc32(f"{key}:".encode())
    for word in set(words):
        chance = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
        if chance % DROP_EVERY == 0:
            at, n = chance % len(word), words.count(word)
            total[word] -= n
            total[word[:at] + word[at + 1:]] += n


def _counted(total: Counter[bytes]) -> pa.RecordBatch:
    long = {word.decode("latin-1"): n for word, n in total.items() if len(word) >= MIN_LETTERS}
    return pa.RecordBatch.from_arrays(
        [pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
        names=["word", "n"])


def reached(levels: int, spent: int = 0) -> list[tuple[tuple[int, ...], int]]:
    """Changes of the counts that a search may make on so many levels, with what they spend.

    ``spent`` is 0 before the surplus, 1 after it and 2 after the deficit.
    """
    if not levels:
        return [((), spent)]
    steps = {0: ((0, 0), (1, 1)), 1: ((0, 1), (-1, 2)), 2: ((0, 2),)}[spent]
    return [((change, *rest), left) for change, now in steps
            for rest, left in reached(levels - 1, now)]


def branch(changes: tuple[int, ...]) -> Column:
    """Upper part of a word's path, changed: its counts of the first letter groups."""
    counts = [F.length("word") - F.length(F.translate("word", letter, "")) + change
              for letter, change in zip(SINGLE_LETTERS, changes)]
    return F.concat_ws(",", *[count.cast("string") for count in counts])


def in_parts(words: DataFrame) -> DataFrame:
    """Each word as a leaf and as a search in every part where it is needed."""
    leaves = words.withColumn("branch", branch((0,) * UPPER_LEVELS)) \
        .withColumn("spent", F.lit(-1))
    searches = words.withColumn("way", F.explode(F.array(*[
        F.struct(branch(changes).alias("branch"), F.lit(spent).alias("spent"))
        for changes, spent in reached(UPPER_LEVELS)]))).select("word", "n", "way.*")
    parts = leaves.groupBy("branch").agg(
        F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts"))
    own, every = F.pmod(F.xxhash64("word"), "parts"), F.sequence(F.lit(0), F.col("parts") - 1)
    as_leaf = F.transform(every, lambda other: own * F.col("parts") + other)
    as_search = F.transform(every, lambda other: other * F.col("parts") + own)
    return (leaves.unionByName(searches).join(parts, "branch")
            .withColumn("part", F.explode(F.when(F.col("spent") < 0, as_leaf).otherwise(as_search)))
            .select("branch", "part", "spent", "word", "n"))


def path(word: str) -> list[int]:
    """How many letters of a word each letter group has."""
    counts = [0] * LEVELS
    for letter in word:
        counts[GROUP[letter]] += 1
    return counts


def build_trie(leaves: list[tuple[str, int, list[int]]], level: int) -> dict | list:
    """Words (with frequency and path) by their counts from ``level`` on; few words are a leaf."""
    if len(leaves) <= LEAF_WORDS or level == LEVELS:
        return [(word, n) for word, n, _ in leaves]
    below: dict[int, list] = {}
    for leaf in leaves:
        below.setdefault(leaf[2][level], []).append(leaf)
    return {count: build_trie(own, level + 1) for count, own in below.items()}


def search(trie: dict | list, word: str, spent: int, level: int) -> Iterator[tuple[str, int]]:
    """Words of the trie, with their frequency, that ``word`` leads to."""
    counts = path(word)
    open_nodes = [(trie, level, spent)]
    while open_nodes:
        node, level, spent = open_nodes.pop()
        if isinstance(node, list):
            yield from (leaf for leaf in node if leads(word, leaf[0]))
            continue
        own, level = counts[level], level + 1
        if own in node:
            open_nodes.append((node[own], level, spent))
        if spent == 0 and own + 1 in node:
            open_nodes.append((node[own + 1], level, 1))
        elif spent == 1 and own - 1 in node:
            open_nodes.append((node[own - 1], level, 2))


def leads(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``, seen from the side that the search starts from.

    That is the shorter word, or of equally long ones the one whose letter comes later.
    """
    more, half = len(b) - len(a), len(a) // 2
    if a[:half] != b[:half] and a[-half:] != b[-half:] or more not in (0, 1):
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    else:
        return more == 1
    return a[at + 1 - more:] == b[at + 1:] and (
        more == 1 or (GROUP[b[at]], b[at]) < (GROUP[a[at]], a[at]))


NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()),
                  ("form_n", pa.int64())])


def _search_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each part, whose leaves come before its searches."""
    leaves, trie, of = [], None, None
    for batch in batches:
        near: dict[str, tuple[int, int, str]] = {}

        def add(word: str, other: str, n: int) -> None:
            count, least, form = near.get(word, (0, 0, ""))
            near[word] = count + 1, *min((least, form), (-n, other))

        rows = zip(*(column.to_pylist() for column in batch.columns))
        for part, own in groupby(rows, key=lambda row: row[:2]):
            if part != of:
                leaves, trie, of = [], None, part
            for _, _, spent, word, n in own:
                if spent < 0:
                    leaves.append((word, n, path(word)))
                    continue
                if trie is None:
                    trie, leaves = build_trie(leaves, UPPER_LEVELS), []
                for other, other_n in search(trie, word, spent, UPPER_LEVELS):
                    add(word, other, other_n)
                    add(other, word, n)
        yield pa.RecordBatch.from_pylist(
            [dict(word=word, n_near=count, form=form, form_n=-least)
             for word, (count, least, form) in near.items()], NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words of every word that has any, and the most frequent of them."""
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        # A fixed number of partitions: the rows are few, but each takes a search.
        in_parts(words).repartition(partitions, "branch", "part")
        .sortWithinPartitions("branch", "part", "spent")
        .mapInArrow(_search_parts, "word string, n_near long, form string, form_n long")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                             F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
                             .alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.minus_n")).alias("form_n"))
    )


def follow(forms: DataFrame) -> DataFrame:
    """Last word on the way from every ``word`` over its ``form``, as ``root``.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so
    there are few steps and no circles.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"),
                               F.col("next").isNotNull().alias("moved")), "word_roots")
        if moved.where("moved").isEmpty():
            return links
        links = moved.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text), each with its form and root.

    Near words differ by one letter. The ``form`` is the most frequent of them if it is at
    least FORM_RATIO times as frequent as the word itself, else null. The ``root`` is where
    the forms lead. ``n``, ``n_near`` and ``form_n`` are the word's occurrences, the number
    of its near words, and the form's occurrences.
    """
    words = stored(count_words(docs), "word_counts")
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = stored(
        words.join(near_words(words), "word", "left")
        .select("word", F.when(is_form, F.col("form")).alias("form"), "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(is_form, F.col("form_n")).alias("form_n")), "word_forms")
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
