"""Allow and block web pages by listed URLs.

A rule names a host and the beginning of a path and covers the host's subdomains.  All
host and path beginnings of a page that could be listed are looked up in a blocked
Bloom filter first; only possible hits reach the exact hash join with the rules, which
removes the false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.common import stored

BITS_PER_KEY = 16
BLOCK_BITS = 256
MAX_BLOCKS = 1 << 20  # 32 MB; a longer list only lets more false positives reach the join


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, "(?s)^.*?://", "")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _place(key: list[Column], blocks: int) -> tuple[Column, list[Column]]:
    """The key's block and the bit it sets in each of the block's four words."""
    spot, bits = F.xxhash64(*key), F.xxhash64(*key, F.lit(1))
    one = F.lit(1).cast("long")
    shifts = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(4)]
    return F.pmod(spot, F.lit(blocks)), [F.call_function("shiftleft", one, shift) for shift in shifts]


def key_filter(keys: DataFrame, names: list[str]) -> DataFrame:
    """A blocked Bloom filter of the different ``keys``: one row with ``blocks`` of four 64-bit words.

    It has ``BITS_PER_KEY`` bits a key but never more than ``MAX_BLOCKS`` blocks.
    """
    blocks = min(MAX_BLOCKS, 1 + keys.count() * BITS_PER_KEY // BLOCK_BITS)
    block, masks = _place([F.col(name) for name in names], blocks)
    words = keys.groupBy(block.alias("id")).agg(F.array(*[F.bit_or(m) for m in masks]).alias("words"))
    every = keys.sparkSession.range(blocks).join(words, "id", "left")
    empty = F.array(*[F.lit(0).cast("long")] * 4)
    rows = F.sort_array(F.collect_list(F.struct("id", F.coalesce("words", empty).alias("words"))))
    return stored(every.agg(F.transform(rows, lambda x: x["words"]).alias("blocks")), "key-filter")


def in_filter(bloom: DataFrame, key: list[Column]) -> Column:
    """Whether ``key`` may be among the filter's keys; never false for one that is."""
    block, masks = _place(key, bloom.select(F.size("blocks")).first()[0])
    words = F.element_at(bloom.scalar(), (block + 1).cast("int"))
    found = F.lit(True)
    for i, mask in enumerate(masks):
        found = found & (words[i].bitwiseAND(mask) != 0)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all its
    subdomains if the page's path begins with the rule's; the longest one (then the one
    with the longer host) decides, and a rule listed twice blocks if either entry does.
    Pages that no rule fits have a null rule and the verdict ``unlisted``; null URLs are
    judged by their empty host and path.
    """
    rules = stored(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "url-rules")
    lengths = [r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect()]
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))

    labels = F.split("host", "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(hosts).alias("rule_host"), starts.alias("starts"))
        .select("host", "path", "rule_host", F.explode("starts").alias("n"))
        .selectExpr("host", "path", "rule_host", "substring(path, 1, n) as rule_path")
    )
    possible = keys.where(in_filter(key_filter(rules, ["host", "path"]), [F.col("rule_host"), F.col("rule_path")]))
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = possible.join(listed, ["rule_host", "rule_path"]).groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")
    )
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")
    )
