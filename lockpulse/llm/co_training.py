"""Document classifiers by co-training on two views.

One classifier sees only the text, the other only the page's metadata. Both start from the labelled documents. In
each round, each labels the unlabelled documents that it is surest of, for the other to learn from. All unlabelled
documents take part: executors score them and count how often each feature comes with each label, so that only counts
reach the driver. What the counts say of a feature is where its weight starts from, and what it keeps if no labelled
document has it. In the end both classifiers are calibrated on labelled documents that neither has seen, and combined into
one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField, StructType

from lockpulse.llm.benchmark_text import split_words
from lockpulse.llm.scratch import written
from lockpulse.llm.texts import map_texts

TEXT_SIZE, METADATA_SIZE = 1 << 18, 1 << 12
UPPER, SYMBOLS, DIGITS = bytes(range(65, 91)), b"!#$%&*<>|=_/\\{}[]", bytes(range(48, 58))
SIZES = (TEXT_SIZE, METADATA_SIZE)
DECAY = 1e-4
#: Scores from -40 to 40 are counted in steps of a hundredth.
STEPS, MIDDLE = 100, 4_000


@dataclass
class Features:
    """For each document the numbers of the features that it has: document ``d`` has ``flat[ends[d-1] : ends[d]]``."""

    flat: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.ends)

    def of(self, rows: np.ndarray) -> Features:
        starts = np.concatenate([[0], self.ends[:-1]])
        size = (self.ends - starts)[rows]
        ends = np.cumsum(size)
        return Features(self.flat[np.repeat(starts[rows] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], ends)


def packed(lists: Sequence[Sequence[int]]) -> Features:
    return Features(np.array([x for own in lists for x in own], np.int64), np.cumsum([len(x) for x in lists], dtype=np.int64))


def text_features(texts: Sequence[str | None]) -> Features:
    """Which words a text has, and in coarse steps its shares of capitals, symbols, digits and repeated words."""
    each = [split_words(t) for t in texts]
    sizes = np.array([len(x) for x in each], np.int64)
    words = np.fromiter(map(crc32, (w for x in each for w in x)), np.int64, int(sizes.sum())) % (TEXT_SIZE - 256)
    known = np.unique(np.repeat(np.arange(len(each)), sizes) * TEXT_SIZE + words)
    distinct = np.bincount(known // TEXT_SIZE, minlength=len(each))
    shares = np.zeros((4, len(each)))
    for d, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        shares[:3, d] = [1 - len(raw.translate(None, kind)) / max(len(raw), 1) for kind in (UPPER, SYMBOLS, DIGITS)]
    shares[3] = 1 - distinct / np.maximum(sizes, 1)
    steps = np.minimum((np.sqrt(np.maximum(shares, 0)) * 20).astype(np.int64), 19)
    coarse = np.arange(len(each)) * TEXT_SIZE + TEXT_SIZE - 256 + np.arange(4)[:, None] * 20 + steps
    every = np.sort(np.concatenate([known, coarse.ravel()]))
    return Features(every % TEXT_SIZE, np.cumsum(np.bincount(every // TEXT_SIZE, minlength=len(each))))


def metadata_features(*columns: Sequence) -> Features:
    """Each column's value, numbers by their magnitude, and the first two values together."""
    def value(x: object) -> str:
        return str(int(np.log2(abs(x) + 1))) if isinstance(x, int | float) and x == x else str(x)

    rows = [[f"{i}={value(x)}" for i, x in enumerate(row)] for row in zip(*columns, strict=True)]
    return packed([[crc32(x.encode("utf-8", "replace")) % METADATA_SIZE for x in (*row, "&".join(row[:2]))] for row in rows])


@dataclass
class Linear:
    """Logistic regression on features that a document has or hasn't."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: Features) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[features.flat])])[features.ends]
        return np.diff(total, prepend=0.0) + self.bias


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def losses(model: Linear, features: Features, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """The logistic loss added up over all documents, and its slope by each weight and the bias."""
    owner = np.repeat(np.arange(len(features)), np.diff(features.ends, prepend=0))
    score = model(features)
    error = chance(score) - labels
    return np.logaddexp(0, score).sum() - score @ labels, np.append(np.bincount(features.flat, error[owner], len(model.weights)), error.sum())


def minimised(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], w: np.ndarray, steps: int, memory: int = 8) -> np.ndarray:
    """Follow ``loss``, which returns a value and its slope, down from ``w`` by limited-memory BFGS."""
    value, slope = loss(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step, factors = -slope, []
        for move, change in reversed(past):
            factors.append(move @ step / (move @ change))
            step = step - factors[-1] * change
        if past:
            move, change = past[-1]
            step = step * (move @ change / (change @ change))
        for (move, change), factor in zip(past, reversed(factors), strict=True):
            step = step + (factor - change @ step / (move @ change)) * move
        length = 1.0 if past else 1 / max(np.abs(slope).sum(), 1e-12)
        while (new := loss(w + length * step))[0] > value + 1e-4 * length * (slope @ step) and length > 1e-8:
            length /= 2
        move, change = length * step, new[1] - slope
        w, (value, slope) = w + move, new
        if move @ change <= 1e-14:
            break
        past = [*past[1 - memory :], (move, change)]
    return w


def fit(features: Features, labels: np.ndarray, start: Linear, steps: int = 40) -> Linear:
    """Minimise the mean logistic loss plus ``DECAY`` / 2 times the squared distance of the weights from those of ``start``."""

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        value, slope = losses(Linear(w[:-1], w[-1]), features, labels)
        away = w[:-1] - start.weights
        return value / len(labels) + DECAY / 2 * (away @ away), slope / len(labels) + DECAY * np.append(away, 0)

    w = minimised(loss, np.append(start.weights, start.bias), steps)
    return Linear(w[:-1], w[-1])


@dataclass
class Combined:
    """Both views, and how much each counts: ``mix`` holds a factor for the text, one for the metadata, and a bias."""

    text: Linear
    metadata: Linear
    mix: np.ndarray

    def __call__(self, text: Features, metadata: Features) -> np.ndarray:
        return chance(self.mix[0] * self.text(text) + self.mix[1] * self.metadata(metadata) + self.mix[2])


def calibrated(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Factors and bias of a logistic regression on a few dense columns, by Newton's method."""
    x = np.column_stack([scores, np.ones(len(labels))])
    out = np.zeros(x.shape[1])
    for _ in range(30):
        p = chance(x @ out)
        slope = x.T @ (p - labels) + 1e-2 * out
        out -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(out)), slope)
    return out


def unpacked(column: pa.Array) -> Features:
    """Features from the bytes of 32-bit numbers."""
    own = column.to_pylist()
    return Features(np.frombuffer(b"".join(own), np.int32), np.cumsum([len(x) // 4 for x in own], dtype=np.int64))


def added_up(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of ``measure``, an array of ``size`` counts. Spark adds them up place by place."""
    counts = StructType([StructField("at", LongType()), StructField("n", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if len(batch):
                total += measure(batch)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": some, "n": total[some]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"packed": [np.stack([batch.column(0), batch.column(1)]).tobytes()]})

    # written, so that the shuffle's files go before the next pass begins
    summed = written(df.mapInArrow(add, counts).groupBy("at").agg(F.sum("n").alias("n")).mapInArrow(pack, StructType([StructField("packed", BinaryType())])), "counts")
    out = np.zeros(size, np.int64)
    for row in summed.toLocalIterator():
        at, n = np.frombuffer(row["packed"], np.int64).reshape(2, -1)
        out[at] = n
    return out


def cutoffs(counts: np.ndarray, share: float, sure: float) -> tuple[float, float]:
    """Below which score a document surely has the label 0, and from which on 1.

    Of the documents that lean to a label the surest ``share`` is taken, so that a rare label has its part.
    """
    least = int(np.ceil(np.log(sure / (1 - sure)) * STEPS))

    def reach(outward: np.ndarray) -> int:
        beyond = np.cumsum(outward[::-1])[::-1]
        return max(least, int(np.searchsorted(-beyond, -share * beyond[0], side="right")) - 1)

    return -reach(counts[:MIDDLE][::-1]) / STEPS, reach(counts[MIDDLE:]) / STEPS


def taught(pool: DataFrame, models: list[list[Linear]], targets: list[str], share: float, sure: float) -> list[list[np.ndarray]]:
    """For each target and view, how often each feature, and last of all any document, was labelled 0 and 1 by the other view.

    Only documents of which a view is sure get a label from it, and only where the target is unknown.
    """
    shared = pool.sparkSession.sparkContext.broadcast(models)

    def views(batch: pa.RecordBatch) -> tuple[list[Features], np.ndarray]:
        """The features, and the scores by target, view and document; NaN where the target is known."""
        both = [unpacked(batch.column(c)) for c in ("_text", "_pages")]
        free = [batch.column(t).is_null().to_numpy(zero_copy_only=False) for t in targets]
        return both, np.array([[np.where(f, np.clip(m(v), -39.99, 39.99), np.nan) for m, v in zip(own, both, strict=True)] for own, f in zip(shared.value, free, strict=True)])

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        flat = views(batch)[1].reshape(2 * len(targets), -1)
        return np.concatenate([np.bincount(np.floor(s[~np.isnan(s)] * STEPS).astype(np.int64) + MIDDLE, minlength=2 * MIDDLE) for s in flat])

    found = added_up(pool, spread, 4 * MIDDLE * len(targets)).reshape(len(targets), 2, -1)
    limits = np.array([[cutoffs(c, share, sure) for c in own] for own in found])

    def lessons(batch: pa.RecordBatch) -> np.ndarray:
        both, scores = views(batch)
        out = []
        for k, (own, (low, high)) in enumerate(zip(scores.reshape(-1, len(batch)), limits.reshape(-1, 2), strict=True)):
            other = 1 - k % 2
            for rows in (np.flatnonzero(own < low), np.flatnonzero(own >= high)):
                out += [np.bincount(both[other].of(rows).flat, minlength=SIZES[other]), [len(rows)]]
        return np.concatenate(out)

    sizes = [SIZES[other] + 1 for _ in targets for other in (1, 0) for _ in (0, 1)]
    parts = np.split(added_up(pool, lessons, sum(sizes)), np.cumsum(sizes)[:-1])
    by_text, by_pages = ([np.stack(parts[i : i + 2]) for i in range(k, len(parts), 4)] for k in (0, 2))
    return [[x, y] for x, y in zip(by_pages, by_text, strict=True)]


def refit(features: Features, labels: np.ndarray, counts: np.ndarray) -> Linear:
    """Fit a view to its labelled documents, starting from what the ``counts`` of these and of taught documents say."""
    for label in (0, 1):
        rows = np.flatnonzero(labels == label)
        counts[label] += np.append(np.bincount(features.of(rows).flat, minlength=counts.shape[1] - 1), len(rows))
    share = (counts[:, :-1] + 1) / (counts[:, -1:] + 2)
    ratio = np.log(share[1] / share[0])
    factor, bias = calibrated(Linear(ratio, 0.0)(features)[:, None], labels)
    return fit(features, labels, Linear(max(factor, 0.0) * ratio, bias))


def train(
    df: DataFrame, labels: DataFrame, targets: Sequence[str], key: str = "doc_id", text: str = "text",
    metadata: Sequence[str] = ("source", "lang", "n_chars"), max_labelled: int = 8_000, rounds: int = 3, share: float = 0.1, sure: float = 0.9,
) -> dict[str, Combined | None]:
    """One pair of views for each column of ``labels`` named in ``targets``, whose values are 0, 1 or null for unknown.

    Starts from about ``max_labelled`` labelled documents, picked by a hash of ``key``; only their features reach the
    driver. A fifth of them is kept aside for calibration. In each round each view labels for the other those of all
    unlabelled documents that it is surest of: a further ``share`` of them, if it is at least ``sure``. A target without
    labels of both kinds has nothing to learn, and gets None. Null texts count as empty, documents that share a key as several.
    A document whose labels contradict each other counts as unlabelled, as does one without a key.
    """

    def start() -> Callable:
        def work(texts: list, *columns: list) -> list:
            return [[x.astype(np.int32).tobytes() for x in np.split(f.flat, f.ends[:-1])] for f in (text_features(texts), metadata_features(*columns))]

        return work

    agreed = [F.when(F.min(t) == F.max(t), F.min(t)).alias(t) for t in targets]
    known = labels.where(F.col(key).isNotNull()).groupBy(key).agg(*agreed)
    level = min(1.0, max_labelled / max(known.count(), 1)) * 1_000_000
    features = map_texts(df, text, [StructField("_text", BinaryType()), StructField("_pages", BinaryType())], start, [key], also=metadata)
    # labels grow with the documents, so they are never sent to every task
    documents = written(features.join(known.withColumn("_known", F.lit(True)).hint("shuffle_merge"), key, "left"), "features")
    sample = documents.where(F.col("_known") & (F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < level))
    rows = sample.select(key, "_text", "_pages", *targets).toPandas().sort_values(key)
    views = [unpacked(pa.array(rows[c], pa.binary())) for c in ("_text", "_pages")]
    own, aside = {}, {}
    for t in targets:
        values = rows[t].to_numpy(float, na_value=np.nan)
        with_label = np.flatnonzero(~np.isnan(values))
        apart, rest = with_label[::5], np.setdiff1d(with_label, with_label[::5])
        if min(len(set(values[apart])), len(set(values[rest]))) == 2:
            own[t] = [(v.of(rest), values[rest]) for v in views]
            aside[t] = [v.of(apart) for v in views], values[apart]
    if not own:
        return dict.fromkeys(targets)
    models = [[fit(x, y, Linear(np.zeros(size), 0.0)) for (x, y), size in zip(pair, SIZES, strict=True)] for pair in own.values()]
    pool = documents.where(" or ".join(f"`{t}` is null" for t in own)).select("_text", "_pages", *own)
    for turn in range(rounds):
        counts = taught(pool, models, list(own), share * (turn + 1), sure)
        models = [[refit(x, y, c) for (x, y), c in zip(pair, two, strict=True)] for pair, two in zip(own.values(), counts, strict=True)]
    out: dict[str, Combined | None] = dict.fromkeys(targets)
    for (t, (features, values)), pair in zip(aside.items(), models, strict=True):
        out[t] = Combined(*pair, calibrated(np.column_stack([m(x) for m, x in zip(pair, features, strict=True)]), values))
    return out


def score(df: DataFrame, models: dict[str, Combined | None], text: str = "text", metadata: Sequence[str] = ("source", "lang", "n_chars"), keep: list[str] | None = None) -> DataFrame:
    """Add for each target the probability ``p_<target>`` that it is 1; null where there was nothing to learn."""
    shared = df.sparkSession.sparkContext.broadcast(models)

    def start() -> Callable:
        def work(texts: list, *columns: list) -> list:
            words, pages = text_features(texts), metadata_features(*columns)
            return [[None] * len(texts) if m is None else m(words, pages) for m in shared.value.values()]

        return work

    return map_texts(df, text, [StructField(f"p_{t}", DoubleType()) for t in models], start, keep, also=metadata)
