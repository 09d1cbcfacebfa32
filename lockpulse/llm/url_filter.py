"""Which pages to fetch or keep, judged by their address alone.

Rules that somebody has written decide first. They seldom cover all hosts, so what they decide also serves to learn from: a
naive Bayes classifier counts the words of allowed and blocked addresses, and judges the rest by theirs. Host names run words
together, as in ``cheappills``. Each is therefore split into the likeliest row of words, given how often each word occurs in
ordinary text.

All counts are kept in tables and joined, never gathered. Host names and addresses count once however many pages have them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from lockpulse.llm.scratch import written
from lockpulse.llm.texts import map_texts

#: The longest part of a host name that the domain name system allows.
LABEL = 63
ALLOW, BLOCK = "allow", "block"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in small letters, and the path up to a query or fragment; both empty if there is no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of some rules that fits an address, or null.

    A rule is a host and a path, such as ``example.org/en/``. It fits its host and all hosts below that, if the
    address's path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own, slash, rest = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` of small letters from a to z occurs in all texts, as ``n``; capitals count as small."""
    words = df.select(F.explode(F.split(F.lower(text), r"\P{L}+")).alias("word"))
    return words.where(F.col("word").rlike("^[a-z]+$") & (F.length("word") <= LABEL)).groupBy("word").agg(F.count("*").alias("n"))


def likeliest_split(name: str, known: Sequence[tuple[int, int, int]], total: int) -> list[str]:
    """Split a name into the row of words with the greatest product of chances, by Viterbi's algorithm.

    ``known`` has the start, the length and the count of each known word in it, ``total`` is the sum of all counts.
    Any other stretch may be a word too, the less likely the longer it is.
    """
    chance = {(start, start + length): log(n / total) for start, length, n in known}
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        unknown = lambda start: log(1 / total) - (end - start) * log(10)
        best.append(max((best[start][0] + chance.get((start, end), unknown(start)), start) for start in range(end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``words``, the likeliest split of each different ``name`` of letters from a to z.

    Names too long for a host stay whole.
    """
    total = counts.agg(F.sum("n")).first()[0] or 1
    distinct = names.select("name").distinct()
    places = F.sequence(F.lit(1), F.length("name"))
    each = distinct.where(F.length("name") <= LABEL).select("name", F.explode(places).alias("start"))
    each = each.select("name", "start", F.explode(F.sequence(F.lit(1), F.length("name") - F.col("start") + 1)).alias("length"))
    found = each.withColumn("word", F.substring("name", F.col("start"), F.col("length"))).join(counts, "word")
    known = found.groupBy("name").agg(F.collect_list(F.struct((F.col("start") - 1).alias("start"), "length", "n")).alias("known"))

    def start() -> Callable:
        def split(name: str, known: list[dict] | None) -> list[str]:
            return likeliest_split(name, [(k["start"], k["length"], k["n"]) for k in known or []], total) if len(name) <= LABEL else [name]

        return lambda names, known: [list(map(split, names, known))]

    return map_texts(distinct.join(known, "name", "left"), "name", [StructField("words", ArrayType(StringType()))], start, ["name"], also=["known"])


def with_tokens(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``tokens`` to different pairs of ``host`` and ``path``: the words of both, marked by where they stand.

    Of numbers only the length counts.
    """
    pieces = lambda c: F.regexp_extract_all(F.lower(c), F.lit("([a-z]+|[0-9]+)"), F.lit(1))
    hosts = addresses.select("host").distinct()
    parts = hosts.select("host", F.posexplode(pieces("host")).alias("at", "name"))
    words = split_names(parts.where(F.col("name").rlike("^[a-z]")), counts)
    numbered = parts.join(words, "name", "left").select("host", F.coalesce("words", F.array(F.translate("name", "123456789", "000000000"))).alias("words"))
    by_host = written(numbered.groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")), "hosts")
    marked = lambda kind, own: F.transform(own, lambda w: F.concat(F.lit(kind), w))
    path = F.transform(pieces("path"), lambda w: F.translate(w, "123456789", "000000000"))
    tokens = F.concat(marked("host ", F.coalesce("words", F.array())), marked("path ", path))
    return addresses.join(by_host, "host", "left").select(*addresses.columns, tokens.alias("tokens"))


def learned(addresses: DataFrame) -> tuple[DataFrame, float] | None:
    """From addresses with ``tokens`` and a ``verdict``: each token's ``weight``, and the weight that all start from.

    Weights above 0 speak for allowing. None unless there are both allowed and blocked addresses.
    """
    is_allowed = F.col("verdict") == ALLOW
    pages = addresses.agg(F.count_if(is_allowed), F.count_if(~is_allowed)).first()
    if not min(pages):
        return None
    each = addresses.select("verdict", F.explode("tokens").alias("token"))
    counts = written(each.groupBy("token").agg(F.count_if(is_allowed).alias("allowed"), F.count_if(~is_allowed).alias("blocked")), "tokens")
    allowed, blocked, different = counts.agg(F.sum("allowed"), F.sum("blocked"), F.count("*")).first()
    share = lambda c, total: F.log((F.col(c) + 1) / F.lit(float((total or 0) + different)))
    return counts.select("token", (share("allowed", allowed) - share("blocked", blocked)).alias("weight")), log(pages[0] / pages[1])


def judge(pages: DataFrame, rules: dict[str, str], texts: DataFrame, url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``weight`` to each page.

    ``rules`` gives the verdict of each rule, ``allow`` or ``block``; ``texts`` has a column ``text`` of ordinary prose. Where no
    rule fits, ``rule`` is null and the address's words decide: ``weight`` is the logarithm of how much likelier it is to be
    allowed. With nothing to learn from, or where both are as likely, pages are allowed. Null addresses and such without ``://``
    have an empty host and path. Repeated rows and those without a key stay as they are. Columns named like results are replaced.
    """
    host, path = host_and_path(F.col(url))
    columns = [c for c in (pages.columns if keep is None else keep) if c not in ("host", "path", "rule", "verdict", "weight")]
    rows = pages.select(F.struct(*[f"`{c}`" for c in columns]).alias("row"), host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), list(rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    ruled = lambda df: df.withColumn("rule", rule).withColumn("verdict", verdict)
    addresses = written(with_tokens(ruled(rows.select("host", "path").distinct()), written(word_counts(texts), "words")), "addresses")
    model = learned(addresses.where("verdict is not null"))
    if model is None:
        return ruled(rows).select("row.*", "host", "path", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"), F.lit(None).cast("double").alias("weight"))
    weights, base = model
    open_ones = addresses.where("verdict is null").select("host", "path", F.explode("tokens").alias("token"))
    judged = written(open_ones.join(weights, "token").groupBy("host", "path").agg((F.sum("weight") + base).alias("weight")), "judged")
    weight = F.when(F.col("verdict").isNull(), F.coalesce("weight", F.lit(base)))
    own = F.coalesce("verdict", F.when(weight >= 0, F.lit(ALLOW)).otherwise(F.lit(BLOCK)))
    return ruled(rows).join(judged, ["host", "path"], "left").select("row.*", "host", "path", "rule", own.alias("verdict"), weight.alias("weight"))
