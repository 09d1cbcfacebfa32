"""Byte-level BPE encoding and decoding with the vocabulary of a public ``tokenizer.json``.

Words are merged together, not one by one: the symbols of many words lie in one flat array, a binary search over
the sorted keys of all mergeable pairs ranks every neighbouring pair, and each round merges the lowest-ranked pair
of every word at once. Texts repeat their words, so each worker merges a word once and then looks it up.

A null text encodes to no tokens and decodes to an empty text, as an empty one does. Special tokens of the
vocabulary that occur in a text become their own ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField

from lockpulse.llm.texts import map_texts

#: The split rule that byte-level BPE vocabularies of this family are published with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space and what follows it up to the next white space. No word of WORDS crosses the end of such a chunk.
#: Python counts U+001C to U+001F as white space; the split rule doesn't.
CHUNKS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Chunks that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
NEVER = np.int32(2**31 - 1)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Merge ranks and token bytes as arrays."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        value = {c: b for b, c in enumerate(letters)}
        self.of_byte = np.array([ids[c] for c in letters], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, made = (np.array([ids[w] for w in side], np.int64) for side in zip(*((a, b, a + b) for a, b in pairs), strict=True))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made.astype(np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        names = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            names[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            names[i] = token.encode()
        self.size = np.array([len(x) for x in names], np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(names), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after the other, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        over_symbols, over_word = [symbols[:0]], [word[:0]]
        # the rank of the pair that each symbol starts; a word's last symbol starts none
        ranks = np.full(len(symbols), NEVER)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            best = np.minimum.reduceat(ranks, starts)
            over = best == NEVER
            if over.any():
                left = np.repeat(~over, sizes)
                over_symbols.append(symbols[~left])
                over_word.append(word[~left])
                symbols, word, ranks, best, sizes = symbols[left], word[left], ranks[left], best[~over], sizes[~over]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(ranks == np.repeat(best, sizes))
            # "aaa" holds the pair "aa" twice: take every other one of a run, from its left end
            first = np.diff(chosen, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbols[chosen] = self.made[ranks[chosen]]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            at = (np.cumsum(stay) - 1)[chosen]
            symbols, word, ranks = symbols[stay], word[stay], ranks[stay]
            touched = np.concatenate([at, at[at > 0] - 1])
            ranks[touched] = NEVER
            touched = touched[touched < len(symbols) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            ranks[touched] = self.rank(symbols[touched], symbols[touched + 1])
        word = np.concatenate(over_word)
        return np.concatenate(over_symbols)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def gather(flat: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces ``flat[at : at + size]``, one after the other."""
    ends = np.cumsum(size)
    return flat[np.repeat(at - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes lists of texts, remembering the tokens of chunks met before."""

    def __init__(self, vocabulary: Vocabulary, special: bool = True):
        self.vocabulary = vocabulary
        names = sorted(vocabulary.special, key=len, reverse=True) if special else []
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.forget()

    def forget(self) -> None:
        self.code: dict[str, int] = {}
        self.flat, self.at, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def chunks(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return CHUNKS.findall(text)
        return [c for i, part in enumerate(self.special.split(text)) for c in ([part] if i % 2 else CHUNKS.findall(part))]

    def learn(self, chunks: list[str]) -> None:
        """Merge the words of new chunks and remember the chunks' tokens."""
        special = self.vocabulary.special if self.special else {}
        words: dict[str, int] = {}
        spelled = [[c] if c in special else WORDS.findall(c) for c in chunks]
        own = np.fromiter((words.setdefault(w, len(words)) for s in spelled for w in s), np.int64)
        tokens, size = self.vocabulary.merge([b"" if w in special else w.encode() for w in words])
        if fixed := {w: i for w, i in words.items() if w in special}:
            size[list(fixed.values())] = 1
            tokens = np.insert(tokens, (np.cumsum(size) - size)[list(fixed.values())] - np.arange(len(fixed)), [special[w] for w in fixed])
        flat = gather(tokens, (np.cumsum(size) - size)[own], size[own])
        ends = np.concatenate([[0], np.cumsum(size[own])])[np.cumsum(np.fromiter(map(len, spelled), np.int64))]
        starts = np.concatenate([[0], ends[:-1]])
        self.at = np.concatenate([self.at, len(self.flat) + starts])
        self.size = np.concatenate([self.size, ends - starts])
        self.flat = np.concatenate([self.flat, flat])
        self.code.update(zip(chunks, range(len(self.code), len(self.code) + len(chunks)), strict=True))

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and how many each text has."""
        if len(self.code) > REMEMBERED:
            self.forget()
        each = [self.chunks(t) if t else [] for t in texts]
        flat = [c for own in each for c in own]
        if new := [c for c in dict.fromkeys(flat) if c not in self.code]:
            self.learn(new)
        codes = np.fromiter(map(self.code.__getitem__, flat), np.int64, len(flat))
        size = self.size[codes]
        ends = np.concatenate([[0], np.cumsum(size)])
        stops = ends[np.cumsum([len(own) for own in each], dtype=np.int64)]
        return gather(self.flat, self.at[codes], size), np.diff(stops, prepend=0)


@lru_cache(maxsize=1)
def encoder_of(file: bytes, special: bool = True) -> Encoder:
    """One encoder for all tasks that a worker runs in turn."""
    return Encoder(Vocabulary(file), special)


def binaries(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose values are ``sizes`` items of ``flat`` each."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * flat.itemsize
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def decoded(vocabulary: Vocabulary, flat: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The text of each run of ``sizes`` tokens. Bytes that aren't UTF-8 become U+FFFD."""
    size = vocabulary.size[flat]
    text = gather(vocabulary.bytes, vocabulary.at[flat], size).tobytes()
    ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    return [text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def _mapped(df: DataFrame, column: str, fields: list, tokenizer_file: str, work: Callable, keep, special: bool = True) -> DataFrame:
    with open(tokenizer_file, "rb") as f:  # the vocabulary travels to the tasks, so only the driver needs the file
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def start() -> Callable:
        return work(encoder_of(shared.value, special))

    return map_texts(df, column, fields, start, keep)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None, width: int = 4, special: bool = True) -> DataFrame:
    """Add ``token_ids``: each text's ids as little-endian unsigned integers of ``width`` bytes.

    Unless ``special``, the name of a special token in a text, such as ``<|endoftext|>``, is text like any other.
    """

    def work(encoder: Encoder) -> Callable:
        def run(texts: list[str | None]) -> list:
            flat, sizes = encoder(texts)
            return [binaries(flat.astype(f"<u{width}"), sizes)]

        return run

    return _mapped(df, text, [StructField("token_ids", BinaryType())], tokenizer_file, work, keep, special)


def decode(df: DataFrame, tokenizer_file: str, token_ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the text that ``token_ids``, as made by ``encode``, stand for."""

    def work(encoder: Encoder) -> Callable:
        def run(values: list[bytes | None]) -> list:
            own = [v or b"" for v in values]
            return [decoded(encoder.vocabulary, np.frombuffer(b"".join(own), "<u4"), np.array([len(v) // 4 for v in own], np.int64))]

        return run

    return _mapped(df, token_ids, [StructField("decoded", StringType())], tokenizer_file, work, keep)


def encode_and_decode(df: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` and the text ``decoded`` from them, in one pass."""

    def work(encoder: Encoder) -> Callable:
        def run(texts: list[str | None]) -> list:
            flat, sizes = encoder(texts)
            return [binaries(flat, sizes), decoded(encoder.vocabulary, flat, sizes)]

        return run

    return _mapped(df, text, [StructField("token_ids", BinaryType()), StructField("decoded", StringType())], tokenizer_file, work, keep)
