"""From raw documents to token ids: five stages, each written as Parquet and read again by the next.

Every stage takes the session, the documents that the one before it kept, and the folder of corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockpulse.llm import benchmark_text, bpe, language_id, simhash, surrogates
from lockpulse.llm.queries import surrogate_secret, table, tokenizer_file
from lockpulse.llm.scratch import written


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, its length column brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*[f"`{c}`" for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letters, and put the predicted language in the column ``lang``.

    If no document has a language to learn from, ``lang`` stays as it is.
    """
    # documents without an id are picked by their text, or else all or none of them would be
    model = language_id.train(docs, key=F.coalesce(F.col("doc_id"), F.xxhash64("text")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near copies, keep the row with the least id, or the first of them. Ids may repeat or be missing."""
    # written, so that a task that runs again sees the same numbers
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.withColumn("_place", F.struct("doc_id", "_row")), key="_place")
    copies = groups.where("_place._row <> component_id._row").select("_place._row")
    return rows.join(copies, "_row", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; documents with nothing else in them go."""
    found = benchmark_text.find_benchmark_text(docs, table(spark, folder, "benchmark"))
    left = found.withColumn("text", benchmark_text.without_spans(F.col("text"), F.col("spans")))
    return with_text(docs, left.where((F.size("spans") == 0) | F.col("text").rlike(benchmark_text.WORDS.pattern)))


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return with_text(docs, surrogates.with_surrogates(docs, surrogate_secret(spark)))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, ready to be packed."""
    coded = bpe.encode(docs, tokenizer_file(), keep=["doc_id", "lang", "source"])
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_text", cut_benchmark_passages),
    ("private_data", replace_private_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table ``documents`` in ``folder`` through all stages; returns the tokens of what is left."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
