"""URL allow and block lists held in cascades of Bloom filters, without joins or Python UDFs.

A rule is a host suffix with a path prefix, such as `example.net/en/`: it fits the host, all its
subdomains, and every path that begins so. Each URL yields a few candidate keys, one for each
host suffix and path prefix as long as some rule's. All candidate keys of the corpus form the
universe over which a cascade is exact: its first level holds the listed keys, the second the
keys of the universe that pass the first by mistake, the third the listed keys that pass the
second by mistake, and so on, until a level makes none. A key is listed if the first level that
rejects it is an even one.

Null URLs and URLs without `://` have an empty host and path and fit no rule; neither does an
empty path, as each rule's path begins with a slash. Repeated rows are judged one by one, and an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path without query and fragment."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def candidate_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Host suffixes joined with path prefixes, of the lengths that occur among the rules."""
    labels = sorted({r.split("/", 1)[0].count(".") + 1 for r in rules})
    depths = sorted({r.count("/") for r in rules})
    keys = []
    for n in labels:
        suffix = F.substring_index(host, ".", -n)
        long_enough = F.size(F.split(host, r"\.")) >= n
        for d in depths:
            prefix = F.concat(F.substring_index(path, "/", d), F.lit("/"))
            fits = long_enough & path.startswith("/") & (F.size(F.split(path, "/")) > d)
            keys.append(F.when(fits, F.concat(suffix, prefix)))
    return F.array_compact(F.array(*keys))


class Level:
    """One Bloom filter, whose bits are a single binary value in the plan."""

    def __init__(self, keys: DataFrame, count: int, odds: float, number: int):
        """Lets about one in `odds` of other keys pass, for 1.44 log2(odds) bits a key."""
        self.number = number
        self.hashes = max(1, round(math.log2(odds)))
        self.bits = 64 * max(1, math.ceil(1.44 * self.hashes * count / 64))
        at = keys.select(F.explode(F.array(*self.positions(F.col("key")))).alias("at"))
        words = at.groupBy(F.floor(F.col("at") / 64).cast("int").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect()
        held = {w["word"]: w["bits"] for w in words}
        self.table = b"".join(held.get(i, 0).to_bytes(8, "little", signed=True) for i in range(self.bits // 64))

    def positions(self, key: Column) -> list[Column]:
        first, second = (F.pmod(F.xxhash64(F.lit(2 * self.number + i), key), F.lit(1 << 40)) for i in range(2))
        return [F.pmod(first + second * i, F.lit(self.bits)) for i in range(self.hashes)]

    def contains(self, key: Column) -> Column:
        hit = F.lit(True)
        for at in self.positions(key):
            byte = F.substring(F.lit(self.table), (F.floor(at / 8) + 1).cast("int"), F.lit(1))
            hit = hit & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1)
        return hit


class Cascade:
    """Exact membership of the universe's keys in a list.

    The first level lets about as many unlisted keys pass as there are listed ones, however
    large the universe is; so a cascade takes some tens of bits for each listed key."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[Level] = []
        inside, outside = listed.select("key").distinct(), universe.select("key").join(listed, "key", "left_anti")
        count = inside.count()
        odds = max(4.0, universe.count() / max(1, count))
        while count:
            level = Level(inside, count, odds, len(self.levels))
            self.levels.append(level)
            passed = outside.where(level.contains(F.col("key"))).checkpoint()
            inside, outside, count, odds = passed, inside, passed.count(), 4.0

    def contains(self, key: Column) -> Column:
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            listed = F.when(~level.contains(key), F.lit(level.number % 2 == 1)).otherwise(listed)
        return listed


def judge_urls(pages: DataFrame, block: list[str], allow: list[str], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule (the longest that fits, else null) and verdict (allow or block).

    Rules end with a slash. A URL that no rule fits gets `default`. Existing columns of those
    names are replaced.
    """
    rules = [*block, *allow]
    if any("/" not in r or not r.endswith("/") for r in rules) or set(block) & set(allow):
        raise ValueError("a rule is a host and a path that ends with a slash, in one list only")
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    parsed = pages.withColumns({"host": host, "path": path})
    if not rules:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = candidate_keys(F.col("host"), F.col("path"), rules)
    universe = parsed.select(F.explode(keys).alias("key")).distinct().checkpoint()
    blocked, allowed = (Cascade(_keys(spark, x), universe) for x in (block, allow))
    listed = F.filter(keys, lambda k: blocked.contains(k) | allowed.contains(k))
    longest = F.element_at(F.array_sort(F.transform(listed, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))), -1)["key"]
    rule = F.when(F.size(listed) > 0, longest)
    verdict = F.when(F.col("rule").isNull(), default).when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    return parsed.withColumn("rule", rule).withColumn("verdict", verdict)


def _keys(spark: SparkSession, rules: list[str]) -> DataFrame:
    return spark.range(1).select(F.explode(F.split(F.lit("\0".join(rules)), "\0")).alias("key")).where("key != ''")
