"""Public tokenizer files, read where the job starts and handed to the tasks by value."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from functools import lru_cache
from string import punctuation

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their merge ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=2)
def load(definition: str):
    """The tokenizer that a JSON definition describes; one per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed(ids: list[int]) -> bytes:
    """Token ids as 32-bit integers: a third of a list's memory, and quick to join."""
    return array("i", ids).tobytes()


def _letters() -> dict[int, str]:
    """The visible character that a byte-level tokenizer writes for each byte, by the byte's number."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = sorted(set(range(256)) - visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def word_encoder(definition: str):
    """A function from words, each perhaps after a space, to their ``packed`` token ids without added ones.

    A byte-level tokenizer cuts letters only from the punctuation or line break that follows them. Such
    parts go to its model at once, which takes well under half the time. Letters beyond the Latin
    alphabets take the usual way, as do all other words and all words of other tokenizers.
    """
    tokenizer, settings = load(definition), json.loads(definition)
    model, before, shown = tokenizer.model, settings.get("pre_tokenizer") or {}, _letters()
    # Letters right after punctuation always take the usual way, so an added token that has some is never missed.
    apart = all(re.search(f"[{re.escape(punctuation)}][A-Za-z]", t["content"]) for t in settings.get("added_tokens", []))
    direct = (apart and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
              and not settings.get("normalizer") and settings["model"].get("type") == "BPE")

    def part_ids(part: str) -> bytes:
        shape = shown[32] + part[1:] if part.isascii() and part[0] == " " else part.encode().decode("latin-1").translate(shown)
        return packed([token.id for token in model.tokenize(shape)])

    mark_ids = lru_cache(maxsize=10_000)(part_ids)

    def line_ids(line: str) -> bytes | None:
        """Ids of letters with any punctuation after them; null for anything else."""
        letters = line.rstrip(punctuation)
        if not letters[letters[:1] == " ":].isalpha() or not letters.isascii() and max(letters) >= "\u0250":
            return None
        return part_ids(letters) + mark_ids(line[len(letters):]) if len(letters) < len(line) else part_ids(letters)

    def word_ids(word: str) -> bytes | None:
        if "\n" not in word:
            return line_ids(word)
        ids = b""
        for line in word.split("\n"):
            if (more := line_ids(line)) is None:
                return None
            ids += mark_ids("\n") + more if ids else more
        return ids

    def encode(words: list[str]) -> list[bytes]:
        found = [word_ids(w) for w in words] if direct else [None] * len(words)
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, x in zip(rest, tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False) if rest else ()):
            found[i] = packed(x.ids)
        return found

    return encode
