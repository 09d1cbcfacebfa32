"""Near-duplicate documents by SimHash, linked through the generalised pigeonhole principle.

A document's fingerprint has 64 bits; two documents are linked if theirs differ in at most ``distance`` bits. To
find such pairs without comparing all, the bits are split into groups, each with a threshold of its own: if the
thresholds add up to ``distance`` less the number of groups plus one, every linked pair differs by no more than the
threshold in at least one group. Bits that tend to agree go into one group, so that groups which separate
documents poorly can be given the strictest thresholds. The split is the one for which a dynamic program expects
the least work. Fingerprints then meet in a join: one side holds its groups as they are, the other probes with
every variation within the threshold, and all pairs that meet are verified over all bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lockpulse.llm.components import components
from lockpulse.llm.scratch import written
from lockpulse.llm.texts import map_texts

BITS = 64
SEED = 42
GROUPS = (2, 3, 4)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bit b is set if it is set in over half of the hashes of all runs of ``shingle`` words, repeats included.

    Words are separated by ASCII white space, and A to Z count as lower case. A text with fewer words is one
    shingle; one without words, or null, gets 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    cuts = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(flat[a:b], SEED) for a, b in cuts), ">u8", len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` as a signed 64-bit integer."""

    def start() -> Callable:
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return map_texts(df, text, [StructField("fingerprint", LongType())], start, keep)


@dataclass(frozen=True)
class BitGroup:
    """Some of the bits, and how far two fingerprints may differ there to be compared; -1: this group isn't used."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return signed(sum(1 << b for b in self.bits))

    def variations(self) -> list[int]:
        return [signed(sum(1 << b for b in some)) for k in range(self.threshold + 1) for some in combinations(self.bits, k)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def joint_counts(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits set, for every two bits; on the diagonal, how many have the bit set."""
    schema = StructType([StructField("n", ArrayType(LongType()))])

    def run(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().astype(np.int64)], pa.list_(pa.int64()))], names=["n"])

    each = fingerprints.mapInArrow(run, schema).select(F.posexplode("n").alias("at", "n"))
    rows = each.groupBy("at").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for at, n in rows:
        out[at] = n
    return out.reshape(BITS, BITS)


def correlated_groups(joint: np.ndarray, total: int, groups: int) -> list[tuple[int, ...]]:
    """Split the bits into groups of like size, each grown by the bit that agrees most with those already in it."""
    share = np.diag(joint) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    strength = np.abs(joint / total - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    left, out = list(range(BITS)), []
    for g in range(groups):
        own = [max(left, key=lambda b: strength[b, left].sum())]
        left.remove(own[0])
        while len(own) < BITS * (g + 1) // groups - BITS * g // groups:
            own.append(max(left, key=lambda b: strength[b, own].sum()))
            left.remove(own[-1])
        out.append(tuple(sorted(own)))
    return out


def within(share: np.ndarray, most: int) -> np.ndarray:
    """The chance that two fingerprints differ in at most 0, 1, ... ``most`` of the bits that are set with ``share``."""
    exactly = np.zeros(most + 1)
    exactly[0] = 1
    for p in 2 * share * (1 - share):
        exactly = exactly * (1 - p) + np.concatenate([[0], exactly[:-1]]) * p
    return np.cumsum(exactly)


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``budget``; ``costs[g][t + 1]`` is that of threshold ``t`` in group ``g``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in enumerate(own, -1):
                if (to := total + t) not in grown or cost + more < grown[to][0]:
                    grown[to] = (cost + more, [*chosen, t])
        best = grown
    return best[budget]


def plan_groups(fingerprints: DataFrame, distance: int) -> list[BitGroup]:
    """Choose the groups and thresholds from statistics of all ``fingerprints``.

    A threshold costs its probes and the pairs that they are expected to meet: those that agree in the whole group,
    which are counted, and those that differ in a few bits, estimated from how often each bit is set.
    """
    joint = joint_counts(fingerprints)
    total = fingerprints.count()
    if not total:
        return []
    splits = {m: correlated_groups(joint, total, m) for m in GROUPS if m <= distance + 1} or {1: [tuple(range(BITS))]}
    masks = {(m, g): BitGroup(bits, 0).mask for m, own in splits.items() for g, bits in enumerate(own)}
    keys = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(g).alias("g"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for (m, g), mask in masks.items()]))
    same = fingerprints.select(keys.alias("k")).groupBy("k").count().groupBy("k.m", "k.g").agg(F.sum(F.expr("double(count) * (count - 1) / 2")))
    equal = {(m, g): pairs for m, g, pairs in same.collect()}
    choices = []
    for m, own in splits.items():
        costs = []
        for g, bits in enumerate(own):
            chance = within((np.diag(joint) / total)[list(bits)], distance)
            expected = equal[m, g] + total * (total - 1) / 2 * (chance - chance[0])
            probes = np.cumsum([comb(len(bits), t) for t in range(distance + 1)]) * total
            costs.append([0.0, *(expected + probes)])
        cost, thresholds = allocate(costs, distance - m + 1)
        choices.append((cost, m, [BitGroup(bits, t) for bits, t in zip(own, thresholds, strict=True)]))
    return min(choices, key=lambda c: c[:2])[2]


def linked(fingerprints: DataFrame, groups: list[BitGroup], distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``distance`` bits; a pair may repeat."""
    used = [(g, group) for g, group in enumerate(groups) if group.threshold >= 0]
    value = F.col("fingerprint")

    def key(g: int, group: BitGroup, change: Column) -> Column:
        return F.struct(F.lit(g).alias("g"), value.bitwiseXOR(change).bitwiseAND(F.lit(group.mask)).alias("key"))

    def varied(g: int, group: BitGroup) -> Column:
        return F.transform(F.array(*[F.lit(c) for c in group.variations()]), lambda change: key(g, group, change))

    index = fingerprints.select(value.alias("a"), F.explode(F.array(*[key(*x, F.lit(0)) for x in used])).alias("k")).select("a", "k.*")
    probes = fingerprints.select(value.alias("b"), F.explode(F.concat(*[varied(*x) for x in used])).alias("k")).select("b", "k.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return index.join(probes, ["g", "key"]).where(near).select("a", "b")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the least key among all documents reachable over links, the document itself included.
    Documents without words share the fingerprint 0 and are linked like any others. Repeated rows stay. Copies cost
    nothing extra: only distinct fingerprints are compared.
    """
    marked = written(with_fingerprint(df, text, shingle, keep=[key]))
    distinct = written(marked.groupBy("fingerprint").agg(F.min(key).alias("_first")))
    values = distinct.select("fingerprint")
    groups = plan_groups(values, distance)
    if not groups:
        return marked.withColumn("component_id", F.col(key))
    roots = components(linked(values, groups, distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
