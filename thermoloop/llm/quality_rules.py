"""Quality rules whose cutoffs provably reject few good documents.

A document's ``excess`` is the largest of its measures, each divided by the
limit of its rule: above 1 it breaks some rule. How far the limits must be
loosened is decided for each stratum (language) with labelled documents. From
the loosest factor to 1, an exact binomial test asks whether the good
documents it rejects could be so few by chance if the true share were above
``MAX_REJECTED``. The last factor before the first failure is taken; such a
fixed order needs no correction, and the error rate is shared out between the
strata. So with probability ``1 - ERROR_RATE`` no stratum loses more than
that share of good documents. A stratum with too few labels rejects nothing.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoloop.llm.common import WORD, materialise

WINDOW = 8  # words that count as repeated if they occur again together
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

MAX_REJECTED = 0.02  # of the good documents of a stratum
ERROR_RATE = 0.05
FACTORS = [16.0, 8.0, 6.0, 4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.1, 1.0]

#: Limit of each rule: symbols, capitals and exclamation marks for each character of a word, repeated lines
#: for each hundred words, and words seen before.
LIMITS = {"symbols": 0.04, "capitals": 0.3, "exclamations": 0.05, "same_lines": 2.0, "pairs": 0.1}


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the counts that the rules need, one row for each row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: x.rlike(WORD))
    windows = F.when(
        F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    )
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]+) \1(?![^\x20\x09-\x0D])")).alias("n_pairs"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    # Windows found again, in order of place; few texts have any.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(again, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))))
    ordered = counted.withColumn("ordered", ordered).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    twin = lambda x, k: F.coalesce(F.get("ordered", k)["hash"] == x["hash"], F.lit(False))
    found = F.filter("ordered", lambda x, i: twin(x, i - 1) | twin(x, i + 1))
    places = F.array_sort(F.transform(found, lambda x: x["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("until"))
    covered = F.aggregate(places, start, lambda a, p: F.struct((a["words"] + p + WINDOW - F.greatest(p, a["until"])).alias("words"), (p + WINDOW).alias("until")))
    repeated = F.coalesce(covered["words"], F.lit(0)).cast("long")
    return ordered.withColumn("n_repeat_words", repeated).drop("lines", "windows", "ordered")


def excess() -> Column:
    """The largest measure of a document as a multiple of its limit; 0 without words."""
    chars, words = F.greatest(F.lit(1), F.col("word_chars")), F.greatest(F.lit(1), F.col("n_words"))
    shares = {
        "symbols": F.col("n_symbols") / chars,
        "capitals": F.col("n_capitals") / chars,
        "exclamations": F.col("n_exclamations") / chars,
        "same_lines": 100 * F.col("n_dup_lines") / words,
        "pairs": F.col("n_pairs") / words,
    }
    return F.greatest(*[share / LIMITS[name] for name, share in shares.items()])


def chance_of_so_few(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``share``; 1 where k is above the mean.

    The term for ``k`` is computed through logarithms, those below it from
    one to the next, so nothing overflows.
    """
    steps = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    last = F.aggregate(steps, F.lit(0.0), lambda a, i: a + F.log((n - k + i) / i)) + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share))
    below = F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (k - i + 1) / (n - k + i) * ((1 - share) / share)).alias("term"),
            (a["sum"] + a["term"] * (k - i + 1) / (n - k + i) * ((1 - share) / share)).alias("sum"),
        ),
    )
    return F.when(k > n * share, F.lit(1.0)).otherwise(F.exp(last) * below["sum"])


def safe_factors(good: DataFrame) -> DataFrame:
    """The strictest safe ``factor`` for each ``lang``, from the ``excess`` of good documents; null where none is safe."""
    rejected = good.groupBy("lang").agg(F.count("*").alias("n"), *[F.count(F.when(F.col("excess") > f, 1)).alias(f"k{i}") for i, f in enumerate(FACTORS)])
    rejected = materialise(rejected, "rejections")
    strata = F.broadcast(rejected.agg(F.count("*").alias("strata")))  # one row
    tests = rejected.crossJoin(strata)
    failed = [F.when(chance_of_so_few(F.col(f"k{i}"), F.col("n"), MAX_REJECTED) > ERROR_RATE / F.col("strata"), i) for i in range(len(FACTORS))]
    first_failure = F.coalesce(*failed, F.lit(len(FACTORS)))
    return tests.select(F.col("lang").alias("_lang"), F.get(F.array(*map(F.lit, FACTORS)), first_failure - 1).alias("factor"))


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures of every row of ``docs``, ``base_failed``, and ``kept``.

    Base rules reject texts under ``MIN_WORDS`` words and those with too many
    repeated words; the others use cutoffs learned from ``labels``. Null and
    empty texts have no words and fail. A null language is a stratum like any
    other. Without labels only the base rules apply. Further columns of
    ``docs`` are ignored, and repeated rows are judged one by one.
    """
    measured = materialise(measure(docs).withColumn("excess", excess()), "measures")
    good = measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    factors = materialise(safe_factors(good), "cutoffs")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.join(factors, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("base_failed", base_failed)
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("excess") > F.col("factor"), F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "excess", "factor")
