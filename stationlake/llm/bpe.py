"""Byte-level BPE as a transducer: text to token ids and back.

The merges are compiled into a finite-state transducer that reads a piece byte by byte. Its
states and arcs come into being when a text first needs them and are shared by all later texts.
A state holds every way in which the bytes read so far can still end, and an arc gives the last
token of the bytes read. Tokens are emitted where all open ways agree, a bounded number of bytes
behind the input.
"""

from __future__ import annotations

import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.llm.tokenizer import SPLIT_PATTERN, packed, read_ranks
from stationlake.llm.words import WordCache, token_ids

#: Texts are encoded so many bytes at a time, which bounds the arrays in between.
SLICE_BYTES = 2 << 20
#: A piece longer than this many bytes has its settled tokens emitted each time so many are read.
LOOKAHEAD = 4096


class Transducer:
    """Lazily determinised BPE transducer over ``ranks`` (byte string to id; the lower id merges first).

    The tokens of a byte string without its last token are the tokens of its shorter part.
    So the last token alone has to be found at each byte: the one that ends there and that,
    set after the tokens before it, the merges would leave as they are.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 120_000):
        self.ranks, self.max_states = ranks, max_states
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, ...]] = {}
        # A tree of all tokens: (node << 8 | byte) to the next node, and the token that ends at a node.
        self.next: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        self.depth = array("I", [0])
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                node = self.next.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
                    self.depth.append(depth)
            self.token_at[node] = rank
        self.inner = bytearray(len(self.token_at))
        for arc in self.next:
            self.inner[arc >> 8] = 1
        self._forget()

    def _forget(self) -> None:
        """Back to the start state alone.

        A state is a tuple of open ends. Each is a number: the token before it plus one (0 at the
        start of a piece) in the upper half, the node of the token tree it has reached in the lower.
        """
        self.states, self.numbers, self.arcs, self.pairs, self.unkept = [(0,)], {(0,): 0}, {}, {}, 0

    def merge(self, piece: bytes, until: int = 1) -> list[int]:
        """Tokens of ``piece`` by the definition: merge the adjacent pair of lowest rank while there is one.

        Stops early at ``until`` parts.
        """
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > until:
            ranked = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            at = ranked.index(min(ranked))
            if ranked[at] > len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _parts(self, token: int) -> tuple[int, ...]:
        """The two tokens whose merge gives ``token``; a single byte has none."""
        known = self.parts.get(token)
        if known is None:
            text = self.bytes_of[token]
            known = self.parts[token] = tuple(self.merge(text, 2)) if len(text) > 1 else ()
        return known

    def _stay(self, first: int, second: int) -> bool:
        """Whether two adjacent tokens survive the merges of their joint bytes.

        Goes back through the merges beside their border, the latest first. A merge across the
        border would have come first if its rank is below that of the merge that took one of
        the two neighbours; of equal ranks, the one further left comes first.
        """
        ranks, bytes_of = self.ranks, self.bytes_of
        never = first_taken = second_taken = len(ranks) + 1
        while True:
            across = ranks.get(bytes_of[first] + bytes_of[second], never)
            if across < first_taken and across <= second_taken and across != never:
                return False
            left, right = self._parts(first), self._parts(second)
            if left and (first > second or not right):
                first, first_taken = left[1], first
            elif right:
                second, second_taken = right[0], second
            else:
                return True

    def _step(self, state: tuple[int, ...], byte: int) -> tuple[tuple[int, ...], int]:
        """State after one more byte, and the last token of the bytes read by then."""
        ends, last, pairs = [], None, self.pairs
        for end in state:
            node = self.next.get((end & 0xFFFFFFFF) << 8 | byte)
            if node is None:
                continue
            before = end >> 32
            if last is None and (token := self.token_at[node]) is not None:
                if (stays := not before or pairs.get(pair := before << 32 | token)) is None:
                    stays = pairs[pair] = self._stay(before - 1, token)
                if stays:
                    last = token
            if self.inner[node]:
                ends.append(before << 32 | node)
        ends.append(last + 1 << 32)
        return tuple(ends), last

    def _settled(self, state: tuple[int, ...], lasts: list[int]) -> int:
        """The last position at which every open end of ``state`` has a border between tokens."""
        borders = {len(lasts) - self.depth[end & 0xFFFFFFFF] for end in state}
        while len(borders) > 1:
            furthest = max(borders)
            borders.remove(furthest)
            borders.add(furthest - len(self.bytes_of[lasts[furthest - 1]]))
        return borders.pop()

    def _back(self, lasts: list[int], at: int) -> list[int]:
        """Tokens of the first ``at`` bytes, from the last token at each byte."""
        ids, bytes_of = [], self.bytes_of
        while at:
            token = lasts[at - 1]
            ids.append(token)
            at -= len(bytes_of[token])
        ids.reverse()
        return ids

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern.

        Memory is bounded: with ``max_states`` states in place, further ones are worked out
        each time they are met, and when that has happened often all are built anew.
        """
        if self.unkept > 4 * self.max_states:
            self._forget()
        if len(self.pairs) > 2 * self.max_states:
            self.pairs.clear()
        arcs, number, state, ids, lasts = self.arcs, 0, None, [], []
        for start in range(0, len(piece), LOOKAHEAD):
            if start:
                settled = self._settled(state if number is None else self.states[number], lasts)
                ids += self._back(lasts, settled)
                del lasts[:settled]
            for byte in piece[start:start + LOOKAHEAD]:
                arc = None if number is None else arcs.get(number << 8 | byte)
                if arc is None:
                    state, last = self._step(state if number is None else self.states[number], byte)
                    before, number = number, self.numbers.get(state)
                    if number is None and len(self.states) < self.max_states:
                        number = self.numbers[state] = len(self.states)
                        self.states.append(state)
                    if before is None or number is None:
                        self.unkept += 1
                    elif len(arcs) < 2 * self.max_states:
                        arcs[before << 8 | byte] = number, last
                else:
                    number, last = arc
                lasts.append(last)
        return ids + self._back(lasts, len(lasts))


@lru_cache(maxsize=2)
def _word_encoder(path_ranks: tuple) -> WordCache:
    transducer, split = Transducer(dict(path_ranks)), regex.compile(SPLIT_PATTERN).findall

    def encode_words(words: list[str]) -> list[bytes]:
        found = []
        for word in words:
            if word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
                found.append(packed(transducer.encode(word.encode())))  # the split pattern leaves it whole
                continue
            ids: list[int] = []
            for piece in split(word):
                ids += transducer.encode(piece.encode())
            found.append(packed(ids))
        return found

    return WordCache(encode_words)


def slices(whole: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``whole`` in parts of about ``SLICE_BYTES``; a longer row is a part of its own."""
    rows = max(1, whole.num_rows * SLICE_BYTES // max(1, whole.nbytes))
    return (whole.slice(at, rows) for at in range(0, whole.num_rows, rows))


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text) by the ranks in ``ranks_file``.

    Strings of special tokens are ordinary text. A null or empty text has no ids, repeated
    rows have one result each, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(ranks_file).items()))

    def ids(batches):
        cache = _word_encoder(shared.value)
        for whole in batches:
            for b in slices(whole):
                yield batch(doc_id=b.column("doc_id"), ids=token_ids(b.column("text"), cache))

    return map_batches(texts_of(docs).select("doc_id", "text"), ids, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks_file: str, chunk: int = 65_536) -> DataFrame:
    """(doc_id, ids, text) from (doc_id, ids), decoded ``chunk`` ids at a time.

    An incremental UTF-8 decoder carries a character that is cut between chunks over to the
    next one; bytes that form no character become U+FFFD. Null ids give an empty text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast({i: token for token, i in read_ranks(ranks_file).items()})

    def texts(batches):
        bytes_of = shared.value.__getitem__

        def text(ids) -> str:
            reader = codecs.getincrementaldecoder("utf-8")("replace")
            parts = [reader.decode(b"".join(map(bytes_of, ids[i:i + chunk].tolist()))) for i in range(0, len(ids), chunk)]
            return "".join(parts) + reader.decode(b"", final=True)

        for b in batches:
            ids = b.column("ids")
            values, at = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            yield batch(doc_id=b.column("doc_id"), ids=ids,
                        text=pa.array([text(values[i:j]) for i, j in zip(at, at[1:])], pa.string()))

    return map_batches(tokens.select("doc_id", "ids"), texts, "doc_id long, ids array<int>, text string")
