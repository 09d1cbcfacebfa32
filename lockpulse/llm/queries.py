"""Each operator applied to a folder of corpus tables, with a compact result for each document or conversation.

Digests stand for long results: tokens, texts and turns themselves come from the operators.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockpulse.llm import benchmark_text, bpe, chat, co_training, language_id, periodic_runs, quality_rules, simhash, suffix_dedup, surrogates, url_filter, whitening

#: Which sites to take pages from, by host and path.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chances that a document is good and that it is toxic, and whether to keep it. Without labels all are kept."""
    documents = table(spark, folder, "documents")
    models = co_training.train(documents, table(spark, folder, "labels"), ["quality", "toxic"])
    scored = co_training.score(documents, models, keep=["doc_id"])
    good = (F.coalesce("p_quality", F.lit(1.0)) >= 0.5) & (F.coalesce("p_toxic", F.lit(0.0)) < 0.5)
    return scored.withColumn("kept", good)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those whose language is known."""
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = table(spark, folder, "documents").withColumn("held_out", aside)
    model = language_id.train(documents.where(~F.col("held_out")), key=F.col("doc_id"))
    return language_id.identify(documents, model, keep=["doc_id", "held_out"])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document as a digest, and that of the text decoded from them."""
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer_file(), keep=["doc_id"])
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def surrogate_secret(spark: SparkSession) -> str:
    """The secret key of surrogates, from the setting ``lockpulse.surrogateKey``.

    Without that setting each call gets a key that nobody knows, so its surrogates match no others.
    """
    return spark.conf.get("lockpulse.surrogateKey", None) or secrets.token_hex(32)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with surrogates in place of personal data."""
    return surrogates.with_surrogates(table(spark, folder, "documents").select("doc_id", "text"), surrogate_secret(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = benchmark_text.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def chat_digests(events: DataFrame) -> DataFrame:
    """Conversations rebuilt from a log and rendered; turns and learned texts are read back from the rendering."""
    rendered = chat.render(chat.fold_events(events))
    read = rendered.withColumn("_turns", chat.turns_of(F.col("formatted")))
    read = read.withColumn("_read", chat.read_turns(F.col("_turns"))).withColumn("_learned", F.array_join(chat.read_learned(F.col("_turns"), F.col("learned")), ""))
    whole = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurred before, and a digest of what is left."""
    left = suffix_dedup.without_repeats(table(spark, folder, "documents"), keep=["doc_id"])
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row for each vector of whole numbers and principal component, with the whitened vector's entry there.

    ``deviation`` is the squared distance from the mean times the squared number of vectors, which is a whole number
    too; null if it doesn't fit 64 bits.
    """
    model = whitening.fit(vectors, "vector")
    white = whitening.whiten(vectors.select("vec_id", "vector"), model, "vector")
    number, sums, shares, error = (0, [], [], 0.0) if model is None else (model.count, model.sums.tolist(), model.explained.tolist(), whitening.error(vectors, model, "vector"))
    apart = F.zip_with("vector", F.lit(sums).cast("array<long>"), lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(number)), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    # in a step of its own, or else it would be worked out again for each component
    whole = white.select("vec_id", deviation.alias("deviation"), "whitened")
    each = whole.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(number).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def periodic_runs_found(documents: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.with_runs(documents, keep=["doc_id"])
    # the greatest length first, then the smallest start and period
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    read = found.withColumn("_longest", F.when(F.size("runs") > 0, longest))
    return read.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        (-F.col("_longest.length")).alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("-1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by the site rules or else by the words in its address."""
    return url_filter.judge(table(spark, folder, "pages"), SITE_RULES, table(spark, folder, "documents"), keep=["page_id"])
