"""Token ids of whole texts by way of their distinct words.

A byte-level BPE never merges across the start of a white-space run, so a text can be cut
there and each piece encoded by itself. A batch of texts repeats its words many times: Arrow
finds the distinct ones, only these are encoded, and the results are spread over the texts.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it, which is what the tokenizers' split patterns mean by \s.
_SPACES = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_RUN = f" [{_SPACES}]"


def strings(column: pa.Array) -> list[str]:
    """Strings without nulls as a list, by way of NumPy, which takes a tenth of the time of ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def cut(texts: pa.Array, specials: tuple[str, ...] = ()) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the piece number of each piece in turn, and where each text's pieces start.

    Nearly all pieces are a space and a word; texts with longer runs of white space after a
    space are cut by a pattern instead. A text that holds one of the ``specials``, which an
    encoder takes out before it splits the rest, stays whole.
    """
    texts = texts.cast(pa.string())
    runs = pc.match_substring_regex(texts, pattern=_RUN).to_numpy(zero_copy_only=False)
    for special in specials:
        runs = runs | pc.match_substring(texts, special).to_numpy(zero_copy_only=False)
    plain = texts if not runs.any() else texts.filter(pa.array(~runs))
    words = pc.split_pattern(plain, " ")
    starts = words.offsets.to_numpy()
    flat = words.flatten()
    first = np.zeros(len(flat), bool)
    first[starts[:-1]] = True
    heads = flat.take(words.offsets[:-1]).dictionary_encode()
    known = pc.if_else(pa.array(first), None, flat).dictionary_encode()
    pieces = [" " + w for w in strings(known.dictionary)] + strings(heads.dictionary)
    codes = known.indices.fill_null(0).to_numpy().astype(np.int64)
    codes[starts[:-1]] = heads.indices.to_numpy() + len(known.dictionary)
    if not runs.any():
        return pieces, codes, starts.astype(np.int64)
    lists = [[t] if any(x in t for x in specials) else _PIECE.findall(t)
             for t in strings(texts.filter(pa.array(runs)))]
    found = pa.array(itertools.chain.from_iterable(lists), pa.string()).dictionary_encode()
    codes = np.concatenate([codes, found.indices.to_numpy() + len(pieces)])
    pieces += strings(found.dictionary)
    ends = np.concatenate([starts, starts[-1] + np.cumsum([len(x) for x in lists])]).astype(np.int32)
    order = np.empty(len(texts), np.int64)
    order[np.concatenate([np.flatnonzero(~runs), np.flatnonzero(runs)])] = np.arange(len(texts))
    rows = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes)).take(pa.array(order))
    return pieces, rows.flatten().to_numpy(), rows.offsets.to_numpy().astype(np.int64)


class WordCache:
    """What an encoder gives for each word, kept for the words seen last.

    ``encode`` takes a list of distinct words, a few thousand at a time. New results fill one
    generation; when it holds ``limit`` bytes it becomes the old one, of which only words that are
    met again live on. Long words, which hardly ever come again, are not kept. ``frequent`` words
    always stay.
    """

    #: Characters of the longest word that is kept, words encoded at a time, and bytes that an entry takes besides its contents.
    LONGEST, TOGETHER, ENTRY = 40, 4096, 200

    def __init__(self, encode: Callable[[list[str]], list], frequent: dict | None = None, limit: int = 64 << 20):
        self.encode, self.frequent, self.limit = encode, frequent or {}, limit
        self.seen, self.old, self.used = {}, {}, 0

    def __call__(self, words: list[str]) -> list:
        tiers = self.frequent.get, self.seen.get, self.old.get
        found, missing, kept = [], [], []
        for i, word in enumerate(words):
            x = tiers[0](word)
            if x is None and (x := tiers[1](word)) is None:
                (missing if (x := tiers[2](word)) is None else kept).append(i)
            found.append(x)
        for some in itertools.batched(missing, self.TOGETHER):
            for i, x in zip(some, self.encode([words[i] for i in some])):
                found[i] = x
        for i in kept + missing:
            if len(words[i]) <= self.LONGEST:
                self._keep(words[i], found[i])
        return found

    def _keep(self, word: str, result) -> None:
        size = self.ENTRY + (len(result) if isinstance(result, bytes) else 0)
        if self.used + size > self.limit:
            self.seen, self.old, self.used = {}, self.seen, 0
        self.seen[word] = result
        self.used += size


def token_ids(texts: pa.Array, cache: WordCache, specials: tuple[str, ...] = ()) -> pa.ListArray:
    """Token ids of each text; ``cache`` gives the ``packed`` ids of a word."""
    pieces, codes, starts = cut(texts, specials)
    found = cache(pieces)
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    values = np.frombuffer(b"".join(found), np.int32)
    begins = np.cumsum(lengths) - lengths
    sizes = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(begins[codes] - ends[:-1], sizes)
    at += np.arange(len(at))
    return pa.ListArray.from_arrays(pa.array(ends[starts].astype(np.int32)), pa.array(values[at]))
