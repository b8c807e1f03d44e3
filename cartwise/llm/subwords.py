"""Subword ids of whole texts, encoded once per distinct word.

A byte-pair tokenizer never joins a letter to the white space or punctuation mark
after it, so a text may be cut there and each piece encoded by itself. Corpora repeat
their words, so each task encodes a piece once and copies its ids everywhere else.
"""

from __future__ import annotations

import os
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cartwise.llm.words import IS_SPACE, LOWER, text_bytes

# Distinct pieces that a Python process remembers before it forgets the rarer half.
REMEMBERED_PIECES = 250_000
_ASCII = np.arange(256)
_LETTER = ((_ASCII | 0x20) >= ord("a")) & ((_ASCII | 0x20) <= ord("z"))
_MARK = (_ASCII > 0x20) & (_ASCII < 0x7F) & ~_LETTER & ~((_ASCII >= 0x30) & (_ASCII <= 0x39))
# Latin letters with accents, which normalisation changes one by one.
_ACCENTED = [chr(c) for c in range(0xC0, 0x250) if chr(c).isalpha()]
_ENCODERS: dict[tuple[str, int], SubwordEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition (a few MB at most), to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class SubwordEncoder:
    """Encodes Arrow text arrays with one tokenizer."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_PIECES):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        first = self.tokenizer.encode("A", add_special_tokens=False).tokens[0]
        self.lowers = first.startswith("a")
        spaced = self.tokenizer.encode(" A", add_special_tokens=False).tokens[0]
        self.space = spaced.removesuffix(first)  # what a space before a word becomes
        # Whether any white space before a word is dropped, so that all of it may count as one.
        self.drops_space = all(self.tokenizer.encode(c + "A", add_special_tokens=False).tokens
                               == [first] for c in " \t\n\v\f\r")
        self.symbols = {ord(c): self._symbols(c) for c in _ACCENTED} | {
            ord(c): c.lower() if self.lowers else c for c in ascii_letters}
        self.known: dict[bytes, int] = {}
        self.uses = np.zeros(0, np.int64)    # how many arrays had piece i
        self.ids = np.zeros(4 * remembered, np.int32)
        self.starts = np.zeros(1, np.int64)  # piece i has the ids starts[i] .. starts[i + 1]

    def _forget(self) -> None:
        """Forget all but the most used pieces, half as many as may be remembered."""
        kept = np.argsort(-self.uses, kind="stable")[:self.remembered // 2]
        pieces = list(self.known)
        self.known = {pieces[i]: place for place, i in enumerate(kept.tolist())}
        lengths = np.diff(self.starts)[kept]
        starts = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.arange(starts[-1]) + np.repeat(self.starts[kept] - starts[:-1], lengths)]
        self.ids = np.zeros(max(4 * self.remembered, len(ids)), np.int32)
        self.ids[:len(ids)] = ids
        self.starts, self.uses = starts, self.uses[kept] // 2

    def _unified(self, data: np.ndarray) -> np.ndarray:
        """Texts with the same ids in which words differ less by case and white space.

        A letter before a character outside ASCII stays, as an accent may join it.
        """
        if self.lowers:
            data = np.where(np.append(data[1:], 0) < 0x80, LOWER[data], data)
        return np.where(IS_SPACE[data], np.uint8(0x20), data) if self.drops_space else data

    def _symbols(self, letter: str) -> str:
        """What the merge rules get to see of a letter."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in splitter.pre_tokenize_str(letter))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts together, and the number of ids of each text."""
        data, edges = text_bytes(texts)
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        data = self._unified(data)
        starts = piece_starts(data)
        starts[edges[:-1][np.diff(edges) > 0]] = True
        cuts = np.flatnonzero(starts)
        offsets = np.append(cuts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        ).dictionary_encode()
        places, piece_of = self._learn(pieces.dictionary.to_pylist()), pieces.indices.to_numpy()
        starts = self.starts[places].astype(np.int32)
        lengths = (self.starts[places + 1] - self.starts[places]).astype(np.int32)[piece_of]
        before = np.append(0, np.cumsum(lengths, dtype=np.int64))
        shift = starts[piece_of] - before[:-1].astype(np.int32)
        ids = self.ids[np.arange(before[-1], dtype=np.int32) + np.repeat(shift, lengths)]
        return ids, np.diff(before[np.searchsorted(cuts, edges)])

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Place of every piece among the remembered ones; new pieces are encoded."""
        if len(self.known) > self.remembered:
            self._forget()
        known = self.known
        new = [p for p in pieces if p not in known]
        if new:
            ids, counts = self.encode_pieces(new)
            used = int(self.starts[-1])
            if used + len(ids) > len(self.ids):
                self.ids = np.append(self.ids, np.zeros(used + len(ids), np.int32))
            self.ids[used:used + len(ids)] = ids
            self.starts = np.append(self.starts, used + np.cumsum(counts))
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
            known.update(zip(new, range(len(known), len(known) + len(new))))
        places = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
        self.uses[places] += 1
        return places

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces and their number per piece.

        Latin letters, the bulk of many vocabularies, need none of the tokenizer's
        normalisation and splitting, so they go straight to its merge rules.
        """
        merge, found = self.tokenizer.model.tokenize, [()] * len(pieces)
        others = []
        for i, piece in enumerate(pieces):
            word = piece[1:] if piece[:1] == b" " else piece
            if word.isalpha():
                text = (word.lower() if self.lowers else word).decode("ascii")
            else:
                text = word.decode("utf-8")
                if not text.isalpha() or max(text) > _ACCENTED[-1]:
                    others.append(i)
                    continue
                text = text.translate(self.symbols)
            if len(word) < len(piece):
                text = self.space + text
            found[i] = [token.id for token in merge(text)]
        for start in range(0, len(others), 1000):  # an encoding takes far more than its ids
            few = others[start:start + 1000]
            for i, encoding in zip(few, self.tokenizer.encode_batch_fast(
                    [pieces[i].decode("utf-8") for i in few], add_special_tokens=False)):
                found[i] = encoding.ids
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(counts.sum())), counts


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes at which a piece may start, whatever stands around it.

    These are punctuation marks after an ASCII letter, and white space after a
    character that is surely not white space: an ASCII one, or one of two bytes from
    U+00C0 on. Other characters may be white space themselves, so none is cut off.
    """
    starts = np.zeros(len(data), bool)
    starts[1:] = _MARK[data[1:]] & _LETTER[data[:-1]]
    at = np.flatnonzero(IS_SPACE[data[1:]]) + 1
    before, lead = data[at - 1], data[np.maximum(at - 2, 0)]
    plain = (before > 0x20) & (before < 0x7F)
    starts[at[plain | ((before >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF))]] = True
    return starts


def encoder(definition: str, remembered: int = REMEMBERED_PIECES) -> SubwordEncoder:
    """This process's encoder for a tokenizer, kept from task to task."""
    key = definition, remembered
    if key not in _ENCODERS:
        _ENCODERS[key] = SubwordEncoder(definition, remembered)
    return _ENCODERS[key]
