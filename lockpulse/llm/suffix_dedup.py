"""Removing every passage of 100 bytes or more that occurred before, in the same document or an earlier one.

Sorting all suffixes of a corpus would bring equal passages together, but a suffix for each byte is far too many. It
is enough to sort suffixes at anchors: an anchor is the place within a window's first bytes whose hash is least, so
two equal windows have their anchors at the same place, and one anchor serves some twenty-five windows. A suffix stands
in the sort by two tokens: the hash of the bytes right after its anchor, which equal windows share, and the hash of
all bytes of all windows that it serves. Two rounds of sorting settle every window:

1. Suffixes that agree in both tokens are copies in full: all but the earliest are removed with all their windows.
2. Where suffixes agree in the first token only, as at the edge of a copied passage, windows are compared one by one.

Each round range-partitions its records by their tokens and their place, with splitters that Spark samples, so that
even a passage found in every document is spread over many tasks. Each task sorts its bucket by one token at a time,
going on to the next only for records still tied, and what lies on either side of a boundary is compared at the end.
Hashes have 128 bits in all, so different passages don't meet by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from lockpulse.llm.scratch import written
from lockpulse.llm.texts import map_texts, slices

WINDOW = 100
#: An anchor is sought among this many places at the start of a window; the bytes after it belong to every such window.
PLACES = 50
SHARED = WINDOW - PLACES + 1
LIMIT = 1 << 18
RECORD = StructType([StructField("a", LongType()), StructField("b", LongType()), StructField("doc", LongType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of one array of bytes, from running sums of each byte's number times a power of a base."""

    BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

    def __init__(self, flat: np.ndarray, which: int):
        forth, self.back, number = tables(which, max(LIMIT, 1 << (len(flat) + 1).bit_length()))
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(number[flat] * forth[: len(flat)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


@lru_cache(maxsize=4)
def tables(which: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of a base, those of its inverse modulo 2**64, and a random number for each byte."""
    base = Hashes.BASES[which]

    def powers(of: int) -> np.ndarray:
        factors = np.full(size + 1, of, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return powers(base), powers(pow(base, -1, 1 << 64)), np.random.default_rng(which).integers(1, 2**63, 256, np.uint64)


def windows_of(sizes: np.ndarray) -> np.ndarray:
    """Which places of the texts, laid end to end, begin a window that ends within its text."""
    ends = np.cumsum(sizes)
    change = np.zeros(int(sizes.sum()) + 1, np.int8)
    long = sizes >= WINDOW
    change[(ends - sizes)[long]] += 1
    change[ends[long] - WINDOW + 1] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def anchors(flat: np.ndarray) -> np.ndarray:
    """For each place the anchor of the window that begins there: of the least hashes within reach, the first."""
    grams = flat.astype(np.uint64)
    for k in (1, 2, 4):
        grams = grams[:-k] | grams[k:] << np.uint64(8 * k)
    # the hash in the upper bits, the place in the lower ones, so that the least number tells the place
    least = (mixed(grams) >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < PLACES:
        step = min(reach, PLACES - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & np.uint64((1 << 32) - 1)).astype(np.int64)


def suffixes(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """A record for each anchor: its two tokens, document, first window, and the end of its last one."""
    sizes = np.array([len(t) for t in texts], np.int64)
    flat = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.flatnonzero(windows_of(sizes))
    if not len(begins):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    anchor = anchors(flat)[begins]
    new = (np.diff(anchor, prepend=-1) != 0) | (np.diff(begins, prepend=-2) != 1)
    at = np.flatnonzero(new)
    first, last, anchor = begins[at], begins[np.append(at[1:], len(begins)) - 1], anchor[at]
    one, two = Hashes(flat, 0), Hashes(flat, 1)
    a = one(anchor, anchor + SHARED)
    b = mixed(two(first, last + WINDOW) + (anchor - first).astype(np.uint64) * np.uint64(0x100000001B3) + (last - first).astype(np.uint64))
    owner = np.searchsorted(np.cumsum(sizes), first, side="right")
    offset = (np.cumsum(sizes) - sizes)[owner]
    return a.view(np.int64), b.view(np.int64), docs[owner], first - offset, last + WINDOW - offset


def windows(texts: list[bytes], docs: np.ndarray, spans: list[list[dict]]) -> tuple[np.ndarray, ...]:
    """A record for each window that lies within one of a text's ``spans``."""
    out = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    for text, doc, own in zip(texts, docs, spans, strict=True):
        flat = np.frombuffer(text, np.uint8)
        begins = np.unique(np.concatenate([np.arange(s["start"], s["end"] - WINDOW + 1) for s in own]))
        one, two = Hashes(flat, 0), Hashes(flat, 1)
        a, b = (h(begins, begins + WINDOW).view(np.int64) for h in (one, two))
        out.append((a, b, np.full(len(begins), doc), begins, begins + WINDOW))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def batch_of(columns: tuple[np.ndarray, ...], schema: StructType) -> pa.RecordBatch:
    kinds = {LongType(): pa.int64(), IntegerType(): pa.int32(), BooleanType(): pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(c).cast(kinds[f.dataType]) for c, f in zip(columns, schema, strict=True)], names=schema.names)


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Sort by the first key; sort by each further key only what is tied in all keys before it."""
    order = np.argsort(keys[0], kind="stable")
    change = np.diff(keys[0][order]) != 0
    for key in keys[1:]:
        tied = np.flatnonzero(~(np.concatenate([[True], change]) & np.concatenate([change, [True]])))
        if not len(tied):
            break
        group = np.concatenate([[0], np.cumsum(change)])[tied]
        own = order[tied]
        order[tied] = own[np.lexsort((key[own], group))]
        change = change | (np.diff(key[order]) != 0)
    return order


def sorted_buckets(records: DataFrame, settle: Callable, schema: StructType) -> DataFrame:
    """Deal out ``records`` by ranges of all their columns and let ``settle`` see each bucket in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        columns = [table.column(n).to_numpy() for n in RECORD.names]
        order = multikey_order(*columns[:4])
        yield batch_of(settle(*(c[order] for c in columns)), schema)

    return records.repartitionByRange("a", "b", "doc", "start").mapInArrow(run, schema)


SETTLED = StructType([*RECORD.fields, StructField("copied", BooleanType())])
JUDGED = StructType([*RECORD.fields, StructField("copied", BooleanType()), StructField("edge", BooleanType())])


def is_copy(a: np.ndarray, b: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which sorted records have an earlier one with the same tokens. A record that occurs twice has only one place."""
    new = np.concatenate([[True], (np.diff(a) != 0) | (np.diff(b) != 0)])
    head = np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))
    return ~new & ((doc != doc[head]) | (start != start[head]))


def settle_suffixes(a: np.ndarray, b: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep the copies, and of the rest what shares its first token with other suffixes or may do so beyond the bucket."""
    copied = is_copy(a, b, doc, start)
    group = np.concatenate([[0], np.cumsum(np.diff(a) != 0)])
    kinds = np.bincount(group, np.concatenate([[1], (np.diff(a) != 0) | (np.diff(b) != 0)]))
    open_ = ~copied & ((kinds[group] > 1) | (group == 0) | (group == group[-1]))
    keep = copied | open_
    return tuple(x[keep] for x in (a, b, doc, start, end, copied))


def settle_windows(a: np.ndarray, b: np.ndarray, doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keep the copies, and the bucket's first and last record for comparison with the buckets beside it."""
    copied = is_copy(a, b, doc, start)
    edge = np.zeros(len(a), bool)
    edge[[0, -1]] = True
    keep = copied | edge
    return tuple(x[keep] for x in (a, b, doc, start, end, copied, edge))


def across_boundaries(judged: DataFrame) -> DataFrame:
    """Settle each bucket's first record, whose like may end the bucket before. There are two rows for each bucket."""
    order = Window.orderBy("a", "b", "doc", "start")
    before = F.lag(F.struct("a", "b")).over(order)
    place = F.lag(F.struct("doc", "start")).over(order)
    edges = judged.where("edge").withColumn("copied", F.col("copied") | F.coalesce((before == F.struct("a", "b")) & (place != F.struct("doc", "start")), F.lit(False)))
    return judged.where("copied and not edge").unionByName(edges.where("copied"))


def spans_by_document(records: DataFrame) -> DataFrame:
    return records.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """For each document with repeated passages, ``doc`` and the ``spans`` of bytes that they cover; spans may overlap.

    ``documents`` has ``doc``, a number, and ``bytes``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "bytes", LIMIT):
                yield batch_of(suffixes(part.column("bytes").to_pylist(), part.column("doc").to_numpy()), RECORD)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "bytes", LIMIT):
                yield batch_of(windows(part.column("bytes").to_pylist(), part.column("doc").to_numpy(), part.column("spans").to_pylist()), RECORD)

    settled = written(sorted_buckets(documents.mapInArrow(cut, RECORD), settle_suffixes, SETTLED))
    unsure = spans_by_document(settled.where("not copied"))
    compared = sorted_buckets(documents.join(unsure, "doc").select("doc", "bytes", "spans").mapInArrow(expand, RECORD), settle_windows, JUDGED)
    copies = across_boundaries(written(compared)).select("doc", "start", "end").unionByName(settled.where("copied").select("doc", "start", "end"))
    return spans_by_document(copies)


def numbered(df: DataFrame, key: str) -> DataFrame:
    """Add ``_doc``, a number of each row's own that follows the order of ``key``, nulls first."""
    value = F.col(key).cast("long")
    if df.groupBy(value.alias("key")).count().where("key is null or count > 1").isEmpty():
        return df.withColumn("_doc", value)
    # rows with one key, or none, are dealt out by their place, so that no task gets them all
    rows = df.withColumn("_row", F.monotonically_increasing_id()).withColumn("_key", value)
    ordered = rows.repartitionByRange("_key", "_row").sortWithinPartitions("_key", "_row")
    # written, so that every later step sees the same numbers
    return written(ordered.withColumn("_doc", F.monotonically_increasing_id()).drop("_row", "_key"))


def without_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``kept``, the bytes that are left of each text in UTF-8, with ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if any 100 bytes around it also start earlier: in a document with a smaller ``key``, an integer, or
    further up in the same one. What was removed elsewhere still counts as earlier. Null texts count as empty. Each
    row is a document of its own: rows without a key come first, and those with the same key in the order of ``df``.
    """
    columns = df.columns if keep is None else keep
    rows = numbered(df.select(*[f"`{c}`" for c in dict.fromkeys([*columns, key, text])]), key)
    value = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    spans = repeated_spans(rows.select(F.col("_doc").alias("doc"), value.alias("bytes"))).withColumnsRenamed({"doc": "_doc", "spans": "_spans"})
    joined = rows.select(*[f"`{c}`" for c in columns], "_doc", value.alias("_bytes")).join(spans, "_doc", "left")

    def start() -> Callable:
        return lambda texts, spans: list(zip(*map(cut_out, texts, spans), strict=True))

    fields = [StructField("kept", BinaryType()), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans"))]
    return map_texts(joined, "_bytes", fields, start, columns, also=["_spans"])


def cut_out(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, int, int]:
    """What is left of a text without ``spans``, its size, and how many bytes went in how many runs."""
    if not spans:
        return text, len(text), 0, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    gone = np.cumsum(change[:-1]) > 0
    left = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return left, len(text), len(text) - len(left), int(np.sum(np.diff(gone.astype(np.int8), prepend=0) == 1))
