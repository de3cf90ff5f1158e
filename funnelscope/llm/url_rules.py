"""Judge URLs by a list of rules on host and path.

A rule names a host and the beginning of a path, such as `example.org/es/`. It
fits the URLs of that host and of its subdomains whose path begins that way,
and the longest fitting rule decides. A full canonical URL (host and path) is
a rule like any other.

Every URL is turned into the keys that a rule for it would have: each suffix of
its host at a dot, with each beginning of its path in one of the lengths that
rules have. A blocked Bloom filter of the rules' keys drops nearly all keys
that no rule has. What passes is joined with the rules by the full key, which
removes the filter's false positives. Only possible hits reach that join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL = r"^(?s).*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = 4  # a block of the filter holds four 64-bit words, and a key sets one bit in each
KEYS_PER_BLOCK = 12
MOST_BLOCKS = 1_000_000  # 40 MB: the filter is broadcast; with more rules than it is made for, more keys pass to the exact join


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """For each word of the key's block, a word in which only the key's bit is set."""
    spread = F.xxhash64(key)
    places = [F.shiftright(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(rows: DataFrame, key: Column, blocks: int) -> DataFrame:
    """Blocked Bloom filter of a 64-bit key: one row per non-empty block, with its words."""
    return rows.groupBy(_block(key, blocks).alias("block")).agg(
        *[F.bit_or(bit).alias(f"word{i}") for i, bit in enumerate(_bits(key))]
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`.

    `rules` has host, path and verdict (allow or block). The rule with the most
    characters wins, then the one with the longer host; of two verdicts for the
    same rule, block wins. Rules with a NULL or empty host are ignored, and a
    NULL path counts as empty. URLs that no rule fits, NULL and malformed URLs
    among them, get a NULL rule and the verdict `otherwise`. Repeated rows are
    judged one by one. Columns of `pages` called host, path, rule or verdict are
    replaced, and all other columns are kept.
    """
    listed = (
        rules.filter(F.length("host") > 0)
        .groupBy(F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("start"))
        .agg(F.max("verdict").alias("rule_verdict"))
    )
    # One number for each length that a rule's path has: at most as many as the longest path has characters.
    lengths = [row[0] for row in listed.select(F.length("start")).distinct().collect()]
    blocks = min(MOST_BLOCKS, 1 + listed.count() // KEYS_PER_BLOCK)

    judged = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    labels = F.split("host", r"\.")
    keys = (
        judged.select("host", "path")
        .distinct()
        .withColumn("first_label", F.explode(F.sequence(F.lit(1), F.size(labels))))
        .withColumn("rule_host", F.array_join(F.slice(labels, F.col("first_label"), F.size(labels)), "."))
        .withColumn("n", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .filter(F.length("path") >= F.col("n"))
        .select("host", "path", "rule_host", F.substring("path", F.lit(1), F.col("n")).alias("start"))
    )
    key = F.xxhash64("rule_host", "start")
    maybe = keys.withColumn("block", _block(key, blocks)).join(F.broadcast(bloom_filter(listed, key, blocks)), "block")
    for i, bit in enumerate(_bits(key)):
        maybe = maybe.filter(F.col(f"word{i}").bitwiseAND(bit) != 0)
    rule = F.concat("rule_host", "start")
    found = (
        maybe.join(listed, ["rule_host", "start"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), "rule_verdict")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    )
    return judged.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
