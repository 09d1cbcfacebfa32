"""Finding stretches of text in which the same words come round again and again.

A run is a longest possible stretch of words that repeats with a fixed period, at least four times over. Periods are
searched by octave: all those from P to 2P - 1 at once. For an octave a text is cut into overlapping tiles whose size
follows the octave, so that any run with such a period shows in its tiles as fragments that overlap. Inside a tile, every
P-th word is a boundary. A run of the octave holds at least two boundaries whose next P words all come again a period
later, that is, whose Z-value for this period is P or more: hashes of all P words from each place on give that for all
boundaries and periods in one comparison. What is found there is extended word by word to its full length in the tile.

Short texts have one tile, in which all octaves are solved where the text is read. The tiles of longer ones are dealt out
to all tasks. Fragments then meet by text and period, and those that touch are stitched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField, StructType

from lockpulse.llm.scratch import written
from lockpulse.llm.texts import map_texts, slices

#: A run repeats at least this often, and has at least this many words.
REPEATS, LEAST = 4, 6
#: Words in a tile of the lowest octaves; higher octaves have tiles of at least ``SPREAD`` times their shortest period.
TILE, SPREAD = 1 << 15, 32
BLOCK = 1 << 20
FRAGMENTS = ArrayType(StructType([StructField(n, LongType()) for n in ("period", "first", "last")]))
WHITE = b" \t\n\r\x0b\x0c"


def word_hashes(text: memoryview) -> np.ndarray:
    """A 64-bit number for each word of a text; words lie between ASCII white space. Equal words have equal numbers."""
    parts, at = [np.zeros(0, np.int64)], 0
    while at < len(text):
        end = min(at + BLOCK, len(text))
        while end < len(text) and text[end] not in WHITE:
            end += 1
        words = bytes(text[at:end]).split()
        parts.append(np.fromiter(map(hash, words), np.int64, len(words)))
        at = end
    return np.concatenate(parts)


def tilings(words: int, tile: int = TILE) -> Iterator[tuple[int, int, int]]:
    """For a text of so many words: the octaves ``low`` to ``high`` that share tiles, and these tiles' size."""
    low = 1
    while REPEATS * low <= words:
        size = max(tile, SPREAD * low)
        high = low
        while REPEATS * 2 * high <= words and (size >= words or max(tile, SPREAD * 2 * high) == size):
            high *= 2
        yield low, high, size
        low = 2 * high


def tiles(words: np.ndarray, tile: int = TILE) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``low``, ``high``, the tile's first word, and its words. Neighbours share three times the longest period and more."""
    for low, high, size in tilings(len(words), tile):
        # places where a word and the one a period later are both in the tile overlap by 6 * high
        shared = 8 * high
        for start in range(0, max(len(words) - shared, 1), size):
            yield low, high, start, words[start : start + size + shared]


@lru_cache(maxsize=4)
def least_factors(most: int) -> np.ndarray:
    """The least prime factor of each number up to ``most``."""
    out = np.arange(most + 1)
    for r in range(2, int(most**0.5) + 1):
        if out[r] == r:
            multiples = np.arange(r * r, most + 1, r)
            out[multiples] = np.minimum(out[multiples], r)
    return out


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of doubled stretches from those of their halves."""
    x = (first ^ (first >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + second
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def solve(parts: list[np.ndarray], low: int, high: int, inner: list[tuple[bool, bool]]) -> list[tuple[int, int, int, int]]:
    """Fragments of runs in some tiles: (tile, period, first, last), where the words from first to last come again.

    ``inner`` says of each tile whether its text goes on before it and after it: fragments that end there may be short.
    """
    if not parts:
        return []
    order = sorted(range(len(parts)), key=lambda i: -len(parts[i]))
    sizes = np.array([len(parts[i]) for i in order])
    # a number of its own after each tile keeps words of different tiles from matching
    marks = np.random.default_rng(0).integers(1 << 62, 1 << 63, len(order), np.int64)
    flat = np.concatenate([x for i, mark in zip(order, marks, strict=True) for x in (parts[i], [mark])]).view(np.uint64)
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    before, after = np.array([inner[i] for i in order]).T
    out = []
    octave, window, half = 1, flat, flat
    while octave <= high and (long := int(np.count_nonzero(sizes >= REPEATS * octave))):
        window = window[: ends[long - 1]]
        if octave >= low:
            for tile, period, first, last in fragments(flat, window, half, octave, starts, ends, before, after):
                out.append((order[tile], period, first - int(starts[tile]), last - int(starts[tile])))
        half, window = window, joined(window[:-octave], window[octave:])
        octave *= 2
    return out


def fragments(flat: np.ndarray, window: np.ndarray, half: np.ndarray, octave: int, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, after: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Fragments with periods of one octave. ``window`` has the hash of ``octave`` words from each place on, ``half`` of half as many."""
    rows = len(window) // octave
    grid = np.concatenate([window, np.zeros(octave, np.uint64)])[: (rows + 1) * octave].reshape(rows + 1, octave)
    boundary, period = np.nonzero(grid[1:] == grid[:-1, :1])
    period += octave
    turn = np.lexsort((boundary, period))
    boundary, period = boundary[turn], period[turn]
    new = np.flatnonzero((np.diff(period, prepend=0) != 0) | (np.diff(boundary, prepend=-2) != 1))
    number = np.diff(new, append=len(boundary))
    long = number >= 2
    first, period = boundary[new][long] * octave, period[new][long]
    last = first + number[long] * octave
    whole = ~is_repeated(window, half, octave, first, period)
    for start, end, p in zip(first[whole].tolist(), last[whole].tolist(), period[whole].tolist(), strict=True):
        tile = int(np.searchsorted(ends, start, side="right"))
        low, high = int(starts[tile]), int(ends[tile]) - 1 - p
        # the next boundary on either side doesn't belong to the fragment, so it ends within an octave
        back, ahead = max(low, start - octave), min(high, end + octave)
        differs = np.flatnonzero(flat[back:start] != flat[back + p : start + p])
        start = back + int(differs[-1]) + 1 if len(differs) else back
        differs = np.flatnonzero(flat[end:ahead] != flat[end + p : ahead + p])
        end = end + int(differs[0]) if len(differs) else ahead
        cut = (start == low and before[tile]) or (end == high and after[tile])
        if cut or end - start >= max((REPEATS - 1) * p, LEAST - p):
            yield tile, p, start, end


def is_repeated(window: np.ndarray, half: np.ndarray, octave: int, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from each place on are themselves a shorter stretch, repeated.

    It is enough to try the period divided by each of its prime factors.
    """
    out = np.zeros(len(at), bool)
    factors, rest = least_factors(2 * octave), period
    while (rest > 1).any():
        shorter = period // factors[rest]
        size = period - shorter
        # two windows, at the start and at the end, cover all words that have to come again
        for hashes, width, fits in ((window, octave, size >= octave), (half, octave // 2, size < octave)):
            some = np.flatnonzero(fits & (rest > 1))
            a, b, end = at[some], at[some] + shorter[some], size[some] - width
            out[some] |= (hashes[a] == hashes[b]) & (hashes[a + end] == hashes[b + end])
        rest = rest // factors[rest]
    return out


#: What is read from a text: fragments, or a tile still to be solved.
READ = StructType(
    [StructField("digest", StringType())]
    + [StructField(n, LongType()) for n in ("low", "high", "start")]
    + [StructField("goes_on", ArrayType(BooleanType())), StructField("words", BinaryType()), StructField("found", FRAGMENTS)]
)


def rows_of(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(READ))


def runs_of_texts(df: DataFrame, text: str = "text", tile: int = TILE) -> DataFrame:
    """The runs of each different text: ``digest``, the text's MD5 sum, and ``runs``, ordered by start and period.

    Texts without runs aren't returned. Copies of a text count as one.
    """

    def shifted(found: list, start: int = 0) -> list[dict]:
        return [{"period": p, "first": a + start, "last": b + start} for _, p, a, b in found]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                digests, short = part.column("digest").to_pylist(), {}
                for digest, value in zip(digests, part.column("text"), strict=True):
                    words = word_hashes(memoryview(value.as_buffer()))
                    if len(words) <= tile:
                        short[digest] = words
                        continue
                    for low, high, start, own in tiles(words, tile):
                        goes_on = [start > 0, start + len(own) < len(words)]
                        yield rows_of([{"digest": digest, "low": low, "high": high, "start": start, "goes_on": goes_on, "words": own.tobytes()}])
                found: dict[int, list] = {}
                for f in solve(list(short.values()), 1, tile, [(False, False)] * len(short)):
                    found.setdefault(f[0], []).append(f)
                yield rows_of([{"digest": digest, "found": shifted(found[i])} for i, digest in enumerate(short) if i in found])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                found = solve([np.frombuffer(row["words"], np.int64)], row["low"], row["high"], [tuple(row["goes_on"])])
                yield rows_of([{"digest": row["digest"], "found": shifted(found, row["start"])}])

    texts = df.where(F.col(text).isNotNull()).select(digest_of(text).alias("digest"), F.col(text).cast("binary").alias("text"))
    once = written(texts.mapInArrow(read, READ), "tiles")
    place = ["digest", "low", "start"]
    # as many tasks as the session has for a shuffle, since a tile is far more work than its size suggests
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    solved = once.where("words is not null").dropDuplicates(place).repartition(tasks, *place).mapInArrow(work, READ)
    found = once.where("words is null").unionByName(solved).select("digest", F.inline("found")).distinct()
    # fragments of one text and period belong together if they touch
    order = Window.partitionBy("digest", "period").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.withColumn("begins", F.coalesce((F.col("first") > reach).cast("long"), F.lit(1)))
    runs = begins.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("digest", "period", "run").agg(
        F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length")
    )
    long = runs.where(F.col("length") >= F.greatest(F.lit(LEAST), REPEATS * F.col("period")))
    return long.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def digest_of(text: str) -> Column:
    return F.md5(F.col(text).cast("binary"))


def collapsed(text: bytes | None, runs: list[dict] | None) -> bytes:
    """The words of a text, joined by one space, without those that only repeat what a run began with."""
    words = text.split() if text else []
    if runs:
        gone = np.zeros(len(words), bool)
        for run in runs:
            gone[run["start"] + run["period"] : run["start"] + run["length"]] = True
        words = [words[i] for i in np.flatnonzero(~gone)]
    return b" ".join(words)


def with_runs(df: DataFrame, text: str = "text", tile: int = TILE, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs``, an array of start, period and length in words, and ``collapsed``, the text without repetitions.

    A run has a smallest period, at least 6 words and at least 4 periods, and can't be made longer. Words lie between
    ASCII white space and are told apart by their bytes; they are numbered from 0. Null texts count as empty.
    Rows stay as they are, repeated ones and those without a key too. ``df`` is read twice. A task holds one text at a
    time, with some 50 bytes for each of its words.
    """
    # written, so that Spark knows its size: a small table goes to all tasks, a large one is joined by shuffle
    runs = written(runs_of_texts(df, text, tile), "runs").withColumnsRenamed({"digest": "_digest", "runs": "_runs"})
    columns = [c for c in (df.columns if keep is None else keep) if c not in ("runs", "collapsed")]
    rows = df.select(F.struct(*[f"`{c}`" for c in columns]).alias("_row"), F.col(text).cast("binary").alias("_text"), digest_of(text).alias("_digest"))

    def start() -> Callable:
        return lambda texts, runs: [list(map(collapsed, texts, runs))]

    made = map_texts(rows.join(runs, "_digest", "left"), "_text", [StructField("_collapsed", BinaryType())], start, ["_row", "_runs"], also=["_runs"])
    return made.select("_row.*", F.coalesce("_runs", F.array()).alias("runs"), F.col("_collapsed").cast("string").alias("collapsed"))
