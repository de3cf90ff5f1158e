"""Drop low-quality documents by thresholds that labelled documents have shown to be safe.

Each rule rejects documents in which a measure (symbols, repeated lines or
repeated phrases per word, word length) is above a cutoff. The cutoffs are
chosen per stratum (by default a language) from a fixed list, on labelled
documents. All rules are tested together, in steps of a fixed order from loose to
strict: a step may be used only if an exact binomial test shows that its cutoffs
and all looser ones together reject less than an allowed share of the good
documents of the stratum. As each step rejects all that the one before it does,
testing ends at the first that fails, and the significance level needn't be
divided by the number of steps. The steps are also tried without each one of the
rules, at a small part of the level, so that a rule which doesn't suit a language
doesn't stop the others. With probability `1 - significance` no stratum loses
more than `false_rejection` of its good documents. Where labels are too few to
show that, no rule is applied.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelscope.llm.text import SPACE_CHARS, hinted, words
from funnelscope.plans.storage import write_and_read

SYMBOLS = "#*$%&|<>"
ALL_RULES = 0.8  # of the significance level goes to the steps with all rules, the rest to those without one


@dataclass(frozen=True)
class Risk:
    """What calibration may cost and which cutoffs it tries."""

    false_rejection: float = 0.02
    significance: float = 0.05
    cutoffs: dict[str, tuple[float, ...]] = field(
        default_factory=lambda: {
            "symbols_per_word": (0.05, 0.1, 0.2, 0.4, 0.8),
            "repeated_lines_per_word": (0.01, 0.02, 0.04, 0.08),
            "repeated_share": (0.1, 0.2, 0.3, 0.4),
            "chars_per_word": (9.0, 12.0, 16.0, 24.0),
        }
    )


def _bound(value: Column, then) -> Column:
    """`then(value)` with the value computed once, however often `then` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def repeated_words(text_words: Column) -> Column:
    """Number of words in three-word windows that occur twice or more, the first occurrence included.

    A window is held as one number: the high bits of its hash, then its
    position. Sorting brings equal windows together, in order of position. At
    least 40 bits of hash remain in texts of up to 16 million words.
    """

    def count(w: Column, low: Column) -> Column:
        """`low` has the bits that hold a position."""
        high = F.bitwise_not(low)
        windows = F.transform(
            F.sequence(F.lit(0).cast("long"), F.size(w) - F.lit(3).cast("long")),
            lambda i: F.xxhash64(*[F.get(w, (i + k).cast("int")) for k in range(3)]).bitwiseAND(high).bitwiseOR(i),
        )
        places = _bound(F.sort_array(windows), repeated_places(low))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("covered"))
        return F.aggregate(
            places,
            start,
            lambda so_far, p: F.struct(
                p.alias("last"), (so_far["covered"] + F.least(F.lit(3), p - so_far["last"])).alias("covered")
            ),
            lambda so_far: so_far["covered"],
        )

    def repeated_places(low: Column):
        def places(s: Column) -> Column:
            equal = F.filter(
                F.sequence(F.lit(0), F.size(s) - 2), lambda i: F.get(s, i).bitwiseOR(low) == F.get(s, i + 1).bitwiseOR(low)
            )
            both = F.flatten(F.transform(equal, lambda i: F.array(F.get(s, i), F.get(s, i + 1))))
            return F.sort_array(F.transform(both, lambda x: x.bitwiseAND(low)))

        return places

    place_bits = F.length(F.bin(F.size(text_words)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), place_bits) - 1
    return F.when(F.size(text_words) < 4, F.lit(0).cast("long")).otherwise(_bound(low, lambda bits: count(text_words, bits)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words. A NULL text counts as empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(F.split(body, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACE_CHARS))) > 0)
    counts = {
        "n_words": lambda w: F.size(w),
        "word_chars": lambda w: F.length(F.array_join(w, "")),
        "n_symbols": lambda w: F.regexp_count(body, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": lambda w: _bound(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words,
    }
    # As the rows of a one-row table per text, the counts are made once, also where a filter uses them several times.
    row = F.transform(F.array(words(body)), lambda w: F.struct(*[count(w).cast("long").alias(c) for c, count in counts.items()]))
    return docs.drop(*counts).select("*", F.inline(row))


def base_failed() -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_lines_per_word": F.col("n_dup_lines") / n,
        "repeated_share": F.col("n_repeat_words") / n,
        "chars_per_word": F.col("word_chars") / n,
    }


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Probability of `k` or fewer successes in `n` trials, summed exactly; 1 where `k` is above the mean."""
    log_odds = F.log(F.lit(rate / (1 - rate)))
    first = (n * F.log(F.lit(1 - rate))).cast("double")
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), F.least(k, F.ceil(n * rate))),
        F.struct(first.alias("log_term"), F.lit(0.0).alias("total")),
        lambda sum_, i: F.struct(
            (sum_["log_term"] + F.when(i < n, F.log((n - i) / (i + 1.0))).otherwise(0.0) + log_odds).alias("log_term"),
            (sum_["total"] + F.exp(sum_["log_term"])).alias("total"),
        ),
        lambda sum_: sum_["total"],
    )
    return F.when(k > n * rate, 1.0).otherwise(total)


def _steps(cutoffs: dict[str, tuple[float, ...]]) -> list[tuple[str, float]]:
    """Rules and cutoffs in the order of their tests: the loosest of every rule, then the next ones."""
    levels = [(level, rule, cutoff) for rule, values in cutoffs.items() for level, cutoff in enumerate(sorted(values, reverse=True))]
    return [(rule, cutoff) for _, rule, cutoff in sorted(levels, key=lambda x: x[0])]


def calibrate(docs: DataFrame, labels: DataFrame, risk: Risk = Risk(), stratum: str = "lang") -> DataFrame:
    """Cutoff per stratum and rule: stratum, then one column per rule, NULL where no cutoff is shown to be safe.

    `labels` has doc_id and quality (1 for a good document). A document with
    contradicting labels counts as good. Of the safe steps, the one with the
    most bad less good documents rejected is chosen, then the loosest. A cutoff
    that alone rejects no more bad than good documents is not applied.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    judged = (
        measure(docs.select("doc_id", F.col("text"), _stratum(stratum).alias("stratum")).join(hinted(known), "doc_id"))
        .filter(~base_failed())
        .withColumns(_measures())
    )
    good = F.col("quality") > 0
    steps = _steps(risk.cutoffs)
    above = [(F.col("without") != rule) & (F.col(rule) > cutoff) for rule, cutoff in steps]
    first = F.coalesce(*[F.when(rejects, at) for at, rejects in enumerate(above)], F.lit(len(steps)))
    counts = (
        judged.withColumn("without", F.explode(F.array(*map(F.lit, ["", *risk.cutoffs]))))
        .withColumn("first", first)
        .groupBy("stratum", "without")
        .agg(
            F.count_if(good).alias("n_good"),
            F.array(
                *[
                    F.struct(
                        F.lit(rule).alias("rule"),
                        F.lit(cutoff).alias("cutoff"),
                        F.count_if(good & (F.col("first") <= at)).alias("good_lost"),
                        F.count_if(~good & (F.col("first") <= at)).alias("bad_found"),
                        (F.count_if(~good & above[at]) > F.count_if(good & above[at])).alias("useful"),
                    )
                    for at, (rule, cutoff) in enumerate(steps)
                ]
            ).alias("tests"),
        )
    )
    counts = write_and_read(counts, "label_counts")
    level = risk.significance / max(1, counts.select("stratum").distinct().count())
    level = F.when(F.col("without") == "", level * ALL_RULES).otherwise(level * (1 - ALL_RULES) / len(risk.cutoffs))
    safe = counts.select("stratum", "n_good", "without", "tests", F.posexplode("tests").alias("at", "t")).filter(
        (at_most(F.col("t.good_lost"), F.col("n_good"), risk.false_rejection) <= level) & (F.col("t.bad_found") > F.col("t.good_lost"))
    )
    used = F.filter(F.slice("tests", F.lit(1), F.col("at") + 1), lambda t: t["useful"])
    best = safe.groupBy("stratum").agg(F.max_by(used, F.struct(F.col("t.bad_found") - F.col("t.good_lost"), -F.col("at"), F.col("without") == "")).alias("used"))
    cutoff = lambda rule: F.array_min(F.transform(F.filter("used", lambda t: t["rule"] == rule), lambda t: t["cutoff"]))
    return best.select("stratum", *[cutoff(rule).alias(f"{rule}_cutoff") for rule in risk.cutoffs])


def judge(docs: DataFrame, labels: DataFrame, risk: Risk = Risk(), stratum: str = "lang") -> DataFrame:
    """Add the five counts of `measure`, base_failed and kept to every document.

    Texts that are NULL, empty or under 50 words fail the base rules. A
    stratum without labels, NULL included, has only those. Repeated rows are
    judged alike, one by one. Columns of `docs` with these names are replaced.
    """
    cutoffs = calibrate(docs, labels, risk, stratum)
    above = F.lit(False)
    for rule, value in _measures().items():
        above = above | F.coalesce(value > F.col(f"{rule}_cutoff"), F.lit(False))
    return (
        measure(docs)
        .withColumn("_stratum", _stratum(stratum))
        .join(cutoffs.withColumnRenamed("stratum", "_stratum"), "_stratum", "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~above)
        .drop("_stratum", *[f"{rule}_cutoff" for rule in risk.cutoffs])
    )
