"""Finding and removing passages of benchmark items in training documents.

Documents are indexed shard by shard: each slice of a partition becomes an FM-index over its words, which is
searched for every phrase of the benchmark at once. A phrase is a window of consecutive words of an item.

Words are runs of ASCII letters and digits, upper or lower case, and of all characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from lockpulse.llm.fm_index import FMIndex
from lockpulse.llm.texts import map_texts

#: Lower case for letters, spaces for all that isn't part of a word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Benchmark text held by every task at once. A larger benchmark takes one pass over the documents for each block.
BLOCK_BYTES = 8 << 20
SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("words", IntegerType())])


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


@dataclass
class Phrases:
    """Windows of items: phrase ``p`` is ``words[starts[p] : starts[p] + sizes[p]]`` and belongs to item ``of[p]``."""

    numbers: dict[bytes, int]
    items: list[str]
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    of: np.ndarray


def phrases_of(items: list[tuple[str, str | None]], window: int) -> Phrases:
    """All windows of ``window`` words; an item with fewer words, but not none, is one window."""
    numbers: dict[bytes, int] = {}
    each = [[numbers.setdefault(w, len(numbers) + 2) for w in split_words(text)] for _, text in items]
    length = np.array([len(x) for x in each], np.int64)
    many = np.where(length > 0, np.maximum(length - window + 1, 1), 0)
    of = np.repeat(np.arange(len(items)), many)
    starts = np.repeat(np.cumsum(length) - length - np.cumsum(many) + many, many) + np.arange(many.sum())
    words = np.array([w for x in each for w in x], np.int64)
    return Phrases(numbers, [name for name, _ in items], words, starts, np.minimum(length, window)[of], of)


def runs(on: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(on.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def search_shard(texts: list[str | None], phrases: Phrases) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """For each text its number of words, the spans that phrases cover, and the items these come from."""
    each = [split_words(t) for t in texts]
    sizes = np.array([len(x) for x in each], np.int64)
    ends = np.cumsum(sizes)
    # 1 stands for every word that no item has, and for the end of a document
    words = np.ones(int(sizes.sum()) + len(each), np.int64)
    at = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(each)), sizes)
    words[at] = np.fromiter(map(phrases.numbers.get, (w for x in each for w in x), repeat(1)), np.int64, len(at))
    spans: list[list[dict]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    phrase, begin = FMIndex(words).search(phrases.words, phrases.starts, phrases.sizes)
    if len(phrase):
        hit = np.zeros(len(words) + 1, np.int64)
        np.add.at(hit, begin, 1)
        np.add.at(hit, begin + phrases.sizes[phrase], -1)
        starts_of = np.concatenate([[0], ends[:-1]]) + np.arange(len(each))
        document = np.searchsorted(starts_of, begin, side="right") - 1
        for d, i in np.unique(np.stack([document, phrases.of[phrase]], 1), axis=0).tolist():
            items[d].append(phrases.items[i])
        first, last = runs(np.cumsum(hit[:-1]) > 0)
        owner = np.searchsorted(starts_of, first, side="right") - 1
        for d in np.unique(owner).tolist():
            bounds = [m.span() for m in WORDS.finditer(texts[d])]
            own = owner == d
            spans[d] = [{"start": bounds[a][0], "end": bounds[b - 1][1], "words": b - a} for a, b in zip((first[own] - starts_of[d]).tolist(), (last[own] - starts_of[d]).tolist(), strict=True)]
    return sizes.tolist(), spans, [sorted(set(x)) for x in items]


def merged(spans: Column) -> Column:
    """Spans of several passes, sorted, with overlapping ones united. Used only where a benchmark takes several passes.

    The number of words of a united span isn't the sum of its parts, so it is counted anew by ``count_words``.
    """
    empty = F.array().cast(ArrayType(SPAN))
    return F.aggregate(
        F.array_sort(spans),
        empty,
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"), F.lit(0).alias("words")))),
        ).otherwise(F.concat(done, F.array(s))),
    )


def count_words(text: Column, spans: Column) -> Column:
    """Give each span the number of words in it."""
    inside = lambda s: F.regexp_count(F.substring(text, s["start"] + 1, s["end"] - s["start"]), F.lit(WORDS.pattern))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), inside(s).alias("words")))


def find_benchmark_text(
    df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10, keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``items``.

    ``spans`` are the stretches of text whose words lie in an occurrence of a window, as character offsets with
    their number of words; ``items`` names the benchmark items found, as sorted strings. Null texts and texts
    without words have none of either. Items without words match nothing; a null item id becomes an empty string.
    """
    total = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    columns = df.columns if keep is None else keep
    out = df
    for k in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == k)
        rows = own.select(F.coalesce(F.col(item).cast("string"), F.lit("")), item_text).collect()
        shared = df.sparkSession.sparkContext.broadcast(phrases_of([tuple(r) for r in rows], window))
        last = k == blocks - 1

        def start(shared=shared) -> Callable:
            return lambda texts: search_shard(texts, shared.value)

        named = ["n_words", "spans", "items"] if blocks == 1 else [f"_{x}_{k}" for x in ("n_words", "spans", "items")]
        fields = [StructField(n, t) for n, t in zip(named, (LongType(), ArrayType(SPAN), ArrayType(StringType())), strict=True)]
        carried = [*columns, *(f"_{x}_{j}" for j in range(k) for x in ("n_words", "spans", "items"))]
        out = map_texts(out, text, fields, start, carried if last and blocks == 1 else list(dict.fromkeys([*carried, text])))
    if blocks > 1:
        every = lambda x: F.concat(*[F.col(f"_{x}_{k}") for k in range(blocks)])
        out = out.select(
            *[f"`{c}`" for c in columns if c not in ("n_words", "spans", "items")],
            F.col("_n_words_0").alias("n_words"),
            count_words(F.col(text), merged(every("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(every("items"))).alias("items"),
        )
    return out


def without_spans(text: Column, spans: Column) -> Column:
    """The text that is left when ``spans`` are cut out."""
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
    end = lambda i: F.when(i == F.size(spans), F.length(text)).otherwise(F.get(spans, i)["start"])
    pieces = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substring(text, begin(i) + 1, end(i) - begin(i)))
    return F.when(F.size(spans) > 0, F.array_join(pieces, "")).otherwise(text)
