"""Token ids of whole texts, with words that repeat encoded once or twice per worker.

Subword merges never cross a boundary between two words, nor between letters
and the signs or line break behind them, so a text's ids are those of its parts
in a row. A worker keeps the ids of the first parts and of those that it has
met twice (up to a fixed number of them), and only others reach the tokenizers
library. Most different words occur once; keeping those would only take memory.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts whose ids a worker keeps in all, about 200 bytes each. Parts met later are encoded anew each time.
KEPT_WORDS = 750_000
#: Places that tell which parts were met before, by hash. Two parts at one place only mean that one is kept at first sight.
MET = 1 << 23
#: The space before a word. Other white space stays with the piece before it.
BETWEEN_WORDS = re.compile(r" (?=\S)")
#: A space that no word follows.
STRAY_SPACE = re.compile(r" (?!\S)")
#: Latin letters and the signs behind them, once or on both sides of a line break.
PARTS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*))?")

_loaded: dict[str, WordTokenizer] = {}


class WordTokenizer:
    """Encodes texts with a tokenizer file of the tokenizers library, without special tokens."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Strings that stand for a token of their own wherever they occur; texts that hold one are encoded whole.
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.kept_words = kept_words
        self.kept = 0
        self.met = bytearray(MET)
        # How the model sees Latin letters, and what stands for the space before a word of them.
        normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {c: split(normal(chr(c)))[0][0] for c in range(256) if chr(c).isalpha()}
        self.caseless = all(seen == self.letters[ord(chr(c).lower())] for c, seen in self.letters.items())
        self.lead = split(normal(" x"))[-1][0][:-1]
        self.later: dict[str, bytes] = {}  # what follows a space
        self.first: dict[str, bytes] = {} if self.lead else self.later  # what opens a text or a line
        self.signs: dict[str, bytes] = {"": b""}  # what follows a letter
        one, two = self._whole(["x", "x\nx"])
        self.line_break = two[len(one):len(two) - len(one)]

    def _whole(self, pieces: Sequence[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _keep(self, part: str, ids: bytes, known: dict[str, bytes]) -> None:
        """Keep the first parts, which hold most of the frequent ones, then what is met for the second time, while there is room."""
        place = hash(part) % MET
        if self.kept < self.kept_words and (self.met[place] or self.kept < self.kept_words // 4):
            known[part] = ids
            self.kept += 1
        self.met[place] = 1

    def _word(self, word: str, known: dict[str, bytes], lead: str) -> bytes:
        """The ids of Latin letters, which need no splitting."""
        if self.caseless:
            word = word.lower()
        ids = known.get(word)
        if ids is None:
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(lead + word.translate(self.letters))]).tobytes()
            self._keep(word, ids, known)
        return ids

    def _signs(self, signs: str) -> bytes:
        """The ids of signs behind a letter."""
        ids = self.signs.get(signs)
        if ids is None:
            ids = self._whole([signs])[0]
            self._keep(signs, ids, self.signs)
        return ids

    def _ids(self, pieces: Sequence[str], known: dict[str, bytes], space: str) -> list[bytes]:
        """The ids of each piece."""
        found, other, lead = list(map(known.get, pieces)), [], self.lead if space else ""
        for i, ids in enumerate(found):
            if ids is not None:
                continue
            parts = PARTS.fullmatch(pieces[i])
            if parts is None:
                other.append(i)
                continue
            word, signs, next_word, next_signs = parts.groups()
            ids = self._word(word, known, lead)
            if signs:
                ids += self._signs(signs)
            if next_word:
                ids += self.line_break + self._word(next_word, self.first, "") + self._signs(next_signs)
            found[i] = ids
            if signs or next_word:
                self._keep(pieces[i], ids, known)
        for i, ids in zip(other, self._whole([space + pieces[i] for i in other])):
            found[i] = ids
            self._keep(pieces[i], ids, known)
        return found

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text counts as empty."""
        if not len(texts):
            return []
        texts = [t or "" for t in texts]
        if any(map(STRAY_SPACE.search, texts)):
            split = pa.array(map(BETWEEN_WORDS.split, texts), pa.list_(pa.large_string()))
        else:
            split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        bounds, words = split.offsets.to_numpy(), split.values.dictionary_encode()
        pieces, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy().copy()
        opening = [pieces[i] for i in which[bounds[:-1]]]
        which[bounds[:-1]] = len(pieces) + np.arange(len(texts))
        table = self._ids(pieces, self.later, " ") + self._ids(opening, self.first, "")

        # Lay the pieces' ids out in text order.
        size = np.fromiter(map(len, table), np.int64, len(table)) // 4
        start, n = np.cumsum(size) - size, size[which]
        ends = np.cumsum(n)
        at = np.repeat(start[which] - ends + n, n) + np.arange(ends[-1])
        out = np.split(np.frombuffer(b"".join(table), "<u4")[at], ends[bounds[1:-1] - 1])
        for i, text in enumerate(texts) if self.special else ():
            if self.special.search(text):
                out[i] = np.frombuffer(self._whole([text])[0], "<u4")
        return out


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file, loaded once."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def in_chunks(ids: Sequence, texts: Sequence[str | None], chars: int = 4_000_000) -> Iterator[tuple[list, list]]:
    """Rows in order, in chunks of about so many characters; a longer text makes a chunk of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= chars:
            yield ids[start:i + 1], texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield ids[start:], texts[start:]
