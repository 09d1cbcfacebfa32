"""Language identification by partial matching.

Each language gets a tree of byte contexts of zero to three bytes. A node holds how often each byte followed its
context in that language's training texts; a byte never seen there is reached by an escape to the next shorter
context. With the counts frozen, every node is one row of code lengths, so the exact number of bits that a language
needs for a text is a sum of table look-ups over its bytes. The language that needs the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lockpulse.llm.texts import map_texts, slices

ORDER = 3
UNKNOWN = "und"
#: Text before a document's first byte counts as line breaks.
START = b"\n" * ORDER
#: Working arrays take some 40 bytes for each byte of text.
LIMIT = 1 << 20


@dataclass
class ContextTree:
    """``child[node, byte]`` leads to the context that is one byte longer to the left, or to 0, which leads nowhere.

    Node 1 is the empty context. Longer contexts have larger numbers, so of the nodes met on the way down the
    largest number is the longest context known. ``bits[node, byte]`` is the byte's code length there.
    """

    child: np.ndarray
    bits: np.ndarray


def code_lengths(grams: np.ndarray, counts: np.ndarray, max_contexts: int) -> ContextTree:
    """The frozen tree from counts of ``ORDER + 1`` byte strings.

    ``grams`` are unsigned 32-bit numbers whose highest byte is the one nearest to the coded byte and whose lowest
    byte is the coded byte itself. At most ``max_contexts`` contexts are kept, the most frequent ones.
    """
    grams, counts = grams.astype(np.int64), counts.astype(np.float64)
    levels = []  # for each order: contexts and their totals
    for k in range(ORDER + 1):
        context, of = np.unique(grams >> (8 * (ORDER + 1 - k)), return_inverse=True)
        levels.append((context, np.bincount(of, counts, len(context))))
    totals = np.concatenate([t for _, t in levels[1:]])
    least = np.sort(totals)[-max_contexts] if len(totals) > max_contexts else 0
    child, chances = [np.zeros((2, 256), np.uint16)], []
    number = {0: np.array([1])}
    kept = {0: np.zeros(1, np.int64)}
    size, above = 2, np.full((1, 256), 1 / 256)
    for k in range(ORDER + 1):
        if k:
            context, total = levels[k]
            context = context[total > least if least else total > 0]
            # a context is at most as frequent as its parent, so the parent was kept as well
            parent = np.searchsorted(kept[k - 1], context >> 8)
            kept[k], number[k] = context, size + np.arange(len(context))
            child.append(np.zeros((len(context), 256), np.uint16))
            size += len(context)
            table = np.concatenate(child)
            table[number[k - 1][parent], context & 255] = number[k]
            child = [table]
            above = chances[-1][parent]
        n = np.zeros((len(kept[k]), 256))
        context = grams >> (8 * (ORDER + 1 - k))
        at = np.minimum(np.searchsorted(kept[k], context), max(len(kept[k]) - 1, 0))
        if len(kept[k]):
            hit = kept[k][at] == context
            np.add.at(n, (at[hit], grams[hit] & 255), counts[hit])
        seen, total = n > 0, n.sum(1, keepdims=True)
        kinds = seen.sum(1, keepdims=True)
        rest = 1 - (above * seen).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            p = np.where(seen, n / (total + kinds), kinds / (total + kinds) * above / rest)
        p = np.where(total == 0, above, p)
        chances.append(p)
    bits = -np.log2(np.maximum(np.concatenate([np.full((1, 256), 1 / 256), *chances]), 1e-30))
    return ContextTree(child[0], bits.astype(np.float32))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each behind START; where each text begins, and where it ends."""
    flat = np.frombuffer(START + START.join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + ORDER)
    return flat, ends - sizes, ends


def total_bits(tree: ContextTree, flat: np.ndarray) -> np.ndarray:
    """The code length of each byte from ``flat[ORDER]`` on."""
    node = np.ones(len(flat) - ORDER, np.intp)
    longest = node
    for k in range(1, ORDER + 1):
        node = tree.child.ravel()[node * 256 + flat[ORDER - k : len(flat) - k]]
        node = node.astype(np.intp)
        longest = np.maximum(longest, node)
    return tree.bits.ravel()[longest * 256 + flat[ORDER:]]


@dataclass
class LanguageModel:
    languages: list[str]
    trees: list[ContextTree]

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """For each text the language, its share of the likelihood, and the bits it needs for each byte."""
        own = [(t or "").encode("utf-8", "replace") for t in texts]
        flat, starts, ends = joined(own)
        bits = np.zeros((len(self.trees), len(own)))
        full = np.flatnonzero(ends > starts)
        if len(full):
            # what lies between a text and the next is the next one's START, which isn't coded
            edges = np.stack([starts[full], ends[full]], 1).ravel() - ORDER
            for k, tree in enumerate(self.trees):
                each = np.append(total_bits(tree, flat), np.float32(0))
                bits[k, full] = np.add.reduceat(each, edges, dtype=np.float64)[::2]
        letters = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        if not self.trees:
            return [UNKNOWN] * len(own), np.zeros(len(own)), np.zeros(len(own))
        best = bits.argmin(0)
        least = bits.min(0)
        share = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(0)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
        return names, np.where(letters, share, 0.0), least / np.maximum(ends - starts, 1)


def gram_counts(df: DataFrame, text: str, language: str) -> DataFrame:
    """How often each string of ``ORDER + 1`` bytes occurs in each language, as ``code_lengths`` takes them."""
    schema = StructType([StructField("language", StringType()), StructField("gram", LongType()), StructField("n", LongType())])

    def run(batches):
        for batch in batches:
            for part in slices(batch, "_text", LIMIT):
                texts, languages = part.column("_text").to_pylist(), part.column("_language").to_pylist()
                for name in sorted(set(languages)):
                    flat, starts, ends = joined([t.encode("utf-8", "replace") for t, n in zip(texts, languages, strict=True) if n == name])
                    gram = flat[ORDER:].astype(np.int64)
                    for k in range(1, ORDER + 1):
                        gram |= flat[ORDER - k : len(flat) - k].astype(np.int64) << (8 * (ORDER + 1 - k))
                    coded = np.zeros(len(flat) + 1, np.int8)
                    np.add.at(coded, starts, 1)
                    np.add.at(coded, ends, -1)
                    grams, n = np.unique(gram[np.cumsum(coded)[ORDER:-1] > 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(grams), pa.array(n)], names=schema.names)

    kept = df.select(F.col(text).alias("_text"), F.col(language).alias("_language")).dropna()
    return kept.mapInArrow(run, schema).groupBy("language", "gram").agg(F.sum("n").alias("n"))


def train(
    df: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: Column | None = None,
    max_documents: int = 2_000,
    max_contexts: int = 8_000,
) -> LanguageModel:
    """Learn one context tree for each value of ``language``.

    Rows with a null text or language teach nothing. Each language is learned from about ``max_documents``
    documents, all of them if it has fewer, picked by a hash of ``key`` (by default, of the text), and keeps
    ``max_contexts`` contexts. Both bound what reaches the driver; neither limits what is classified.
    """
    known = df.where(F.col(language).isNotNull())
    share = {r[0]: min(1.0, max_documents / r[1]) for r in known.groupBy(language).count().collect()}
    if not share:
        return LanguageModel([], [])
    level = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col(language)]
    picked = known.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(text) if key is None else key), F.lit(1_000_000)) < level * 1_000_000)
    counts = gram_counts(picked, text, language).toPandas()
    languages = sorted(counts["language"].unique())
    trees = []
    for name in languages:
        own = counts[counts["language"] == name].sort_values("gram")
        trees.append(code_lengths(own["gram"].to_numpy(), own["n"].to_numpy(), max_contexts))
    return LanguageModel(languages, trees)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the winner's share of the likelihood over all languages. A text that is null or has no letter
    gets the language ``und`` and score 0, and so does every text if the model has learned nothing. Of languages
    that need equally many bits the first by name wins.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]

    def start() -> Callable:
        return shared.value

    return map_texts(df, text, fields, start, keep, LIMIT)
