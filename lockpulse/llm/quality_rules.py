"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents on one side of a cutoff: too many symbols for each word, too much repetition, and so on.
Labelled documents decide how strict a cutoff may be. For every language and every cutoff on a rule's grid, the good
documents that it would reject are counted, and an exact binomial test asks whether the true share of good
documents rejected can exceed the allowed risk. The risk is divided among the rules, and the error rate among all
rules and languages, so that with the stated confidence no language loses more than the allowed share of its good
documents. Where the labels are too few to prove anything, nothing is rejected.

All work is done by Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockpulse.llm.scratch import written

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: Each rule rejects what exceeds a cutoff. Cutoffs run from the loosest to the strictest.
RULES = {
    "symbols_per_word": [3.0, 2.5, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "exclamations_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "repeated_words_share": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeated_lines_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "word_length": [40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0, 9.0],
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations")


@dataclass(frozen=True)
class Risk:
    """At most ``share`` of a language's good documents may be rejected, with probability ``1 - error``.

    ``weight`` is how many bad documents a cutoff must catch for each good one that it loses.
    """

    share: float = 0.03
    error: float = 0.05
    weight: int = 10


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_counts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts that the rules are made of; all are 0 for a null text.

    Words are separated by ASCII white space. ``word_chars`` counts the characters of all words, ``n_symbols``
    those of SYMBOLS, ``n_lines`` lines with a word, ``n_dup_lines`` those of them that equal an earlier line, and
    ``n_repeat_words`` the words in runs of three words that occur more than once in the text, the first time
    included.
    """
    columns = [f"`{c}`" for c in (df.columns if keep is None else keep) if c not in COUNTS]
    value = F.coalesce(F.col(text), F.lit(""))
    at = lambda array, i: F.get(F.col(array), i)
    out = df.select(
        *columns,
        F.array_remove(F.split(F.translate(value, SPACES, " " * len(SPACES)), " "), "").alias("_words"),
        F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.length(without(value, SPACES)).cast("long").alias("word_chars"),
        (F.length(value) - F.length(without(value, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length(value) - F.length(without(value, "!"))).cast("long").alias("n_exclamations"),
    )
    runs = F.when(F.size("_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[at("_words", i + k) for k in range(WINDOW)])))
    out = out.withColumn("_runs", runs)
    # most texts repeat no run at all, which is cheap to see
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    out = out.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda r, j: (at("_sorted", j + 1)["h"] == r["h"]) | ((j > 0) & (at("_sorted", F.greatest(j - 1, F.lit(0)))["h"] == r["h"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    # runs that overlap share words: each adds those that the run before it didn't reach
    covered = F.aggregate(F.array_sort(F.transform(twice, lambda r: r["i"])), start, lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return out.select(
        *columns,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        "n_exclamations",
    )


def measures() -> dict[str, Column]:
    """What each rule compares with its cutoff."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "repeated_words_share": F.col("n_repeat_words") / words,
        "repeated_lines_share": F.col("n_dup_lines") / lines,
        "word_length": F.col("word_chars") / words,
    }


def at_most(k: Column, n: Column, p: float) -> Column:
    """The chance of ``k`` or fewer hits in ``n`` trials of probability ``p``, summed exactly.

    Terms are carried as logarithms, since the first ones may be too small to write down.
    """
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), F.exp(first).alias("sum"))
    odds = F.log(F.lit(p / (1 - p)))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((n - j + 1) / j) + odds
        return F.struct(term.alias("term"), (a["sum"] + F.exp(term)).alias("sum"))

    return F.when(k == 0, F.exp(first)).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add, lambda a: a["sum"]))


def safe_cutoffs(labelled: DataFrame, stratum: str, good: Column, risk: Risk = Risk()) -> DataFrame:
    """For each stratum and rule the cutoff to use: ``stratum``, ``rule``, ``cutoff``, ``n_good``, ``n_lost``.

    ``labelled`` has the counts of ``text_counts``. Of the cutoffs that are proven safe, the one is used that
    rejects the most bad documents less the weighted good ones, the loosest of them if several do equally well. A
    stratum has no row for a rule without a safe cutoff that helps.
    """
    value = measures()
    grid = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (value[rule] > c).alias("hit")) for rule, cuts in RULES.items() for c in cuts])
    tested = labelled.where(good.isNotNull()).select(F.col(stratum).alias("stratum"), good.alias("good"), F.explode(grid).alias("g")).select("stratum", "good", "g.*")
    total = tested.groupBy("stratum", "rule", "cutoff").agg(
        F.count_if("good").alias("n_good"), F.count_if(F.col("good") & F.col("hit")).alias("n_lost"), F.count_if(~F.col("good") & F.col("hit")).alias("n_caught")
    )
    share = risk.share / len(RULES)
    strata = F.greatest(F.lit(1), F.lit(labelled.select(stratum).distinct().count()))
    # the share of good documents lost can only grow along a rule's grid, so the cutoffs of one rule are tested in a fixed order
    # and need no correction among themselves
    proven = (F.col("n_lost") < F.col("n_good") * share) & (at_most(F.when(F.col("n_lost") < F.col("n_good") * share, F.col("n_lost")).otherwise(0), F.col("n_good"), share) <= F.lit(risk.error) / (len(RULES) * strata))
    gain = F.struct((F.col("n_caught") - risk.weight * F.col("n_lost")).alias("gain"), "cutoff", "n_good", "n_lost")
    best = total.where(proven & (gain["gain"] > 0)).groupBy("stratum", "rule").agg(F.max(gain).alias("best"))
    return best.select("stratum", "rule", "best.cutoff", "best.n_good", "best.n_lost")


def judge(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", good: str = "quality", risk: Risk = Risk()) -> DataFrame:
    """One row per document: ``key``, the counts, ``base_failed``, the ``rules`` broken, and ``kept``.

    Texts of fewer than 50 words, or with over half of their words in repeated runs, fail outright. ``labels`` says
    for some keys whether the document is good (1) or not (0); null labels count for nothing. Rows without a stratum
    form one of their own. A key labelled more than once counts as often as it is labelled.
    """
    named = df.select(key, F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_stratum"), F.col(text).alias("_text"))
    counts = written(text_counts(named, "_text", [key, "_stratum"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = counts.where(~failed).join(labels.select(key, (F.col(good) > 0).alias("_good")), key)
    cutoffs = safe_cutoffs(known, "_stratum", F.col("_good"), risk)
    own = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    broken = F.array_compact(F.array(*[F.when(value > F.try_element_at("_cutoffs", F.lit(rule)), rule) for rule, value in measures().items()]))
    out = counts.join(own, "_stratum", "left").withColumn("base_failed", failed).withColumn("rules", broken)
    return out.select(key, *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("rules") == 0)).alias("kept"), "rules")
