"""Allows or blocks URLs by host and path rules kept in a cascade of Bloom filters.

One Bloom filter of the listed keys would also accept some unlisted ones. All keys that the
pages can ask for are known, so these false positives are put in a second filter, the listed
keys that this one accepts in a third, and so on until a level accepts nothing wrong. The answer
for any key of these pages is then exact, and a page is judged without a join.

Only built-in Spark functions run here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.workspace import shared_dir

BITS_PER_KEY = 12
HASHES = 6

# Host, path and verdict of each rule.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _bit(key: Column, level: int, j: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(j)), F.lit(size))


def _bloom_filter(keys: DataFrame, level: int) -> Callable[[Column], Column] | None:
    """A membership test of the column ``key`` of ``keys``; None without keys.

    The driver holds the filter's bits: ``BITS_PER_KEY`` for each key in it.
    """
    n = keys.count()
    if not n:
        return None
    words = -(-n * BITS_PER_KEY // 64)
    size = words * 64
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), level, j, size) for j in range(HASHES)])).alias("bit"))
    rows = (
        bits.groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
        .collect()
    )
    values = dict(rows)
    table = F.split(F.lit(",".join(str(values.get(i, 0)) for i in range(words))), ",").cast("array<bigint>")

    def contains(key: Column) -> Column:
        found = F.lit(True)
        for j in range(HASHES):
            bit = _bit(key, level, j, size)
            found = found & (F.getbit(F.get(table, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return found

    return contains


def bloom_cascade(listed: DataFrame, unlisted: Callable[[Callable[[Column], Column]], DataFrame]) -> Callable[[Column], Column]:
    """An exact membership test for the keys in ``listed`` (distinct, column ``key``).

    ``unlisted`` gets the first filter's test and returns the distinct other keys that pass it.
    """
    filters = []
    inside, outside = listed, None
    while (test := _bloom_filter(inside, len(filters))) is not None:
        filters.append(test)
        passed = unlisted(test) if outside is None else outside.where(test(F.col("key")))
        inside, outside = passed.checkpoint(), inside

    def contains(key: Column) -> Column:
        # A key that a level rejects belongs to the side which that level does not hold.
        answer = F.lit(len(filters) % 2 == 1)
        for level in reversed(range(len(filters))):
            answer = F.when(filters[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return contains


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """``page_id`` with the ``host`` and ``path`` of ``url``, both empty without ``://``."""
    upper = "".join(map(chr, range(65, 91)))
    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^[^?#]*", 0)
    slash = F.instr("rest", "/")
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.when(slash > 0, F.expr("substring(rest, 1, instr(rest, '/') - 1)")).otherwise(F.col("rest")), upper, upper.lower()).alias("host"),
        F.when(slash > 0, F.expr("substring(rest, instr(rest, '/'))")).otherwise("").alias("path"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict on every URL of ``pages`` (``page_id``, ``url``; other columns are ignored).

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict`` (allow or block). A rule
    fits its host and all subdomains where the URL's path starts with the rule's. The longest
    fitting rule counts, and a URL that no rule fits is allowed. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (host and path, null if none fits) and ``verdict``.
    """
    shared_dir(pages.sparkSession)
    listed = rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict").dropDuplicates(["key"]).checkpoint()
    depths = sorted(r[0] for r in listed.select(F.size(F.split("host", r"\."))).distinct().collect())
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())

    # Every key a page can match: the host's last labels with the path's first characters.
    labels = F.split("host", r"\.")
    asked = [
        F.when((F.size(labels) >= d) & (F.length("path") >= n), F.concat(F.array_join(F.slice(labels, -d, d), "."), F.substring("path", 1, n)))
        for d in depths
        for n in lengths
    ]
    split = with_host_and_path(pages)
    asking = split.withColumn("keys", F.array_compact(F.array(*asked)) if asked else F.array().cast("array<string>"))

    def unlisted(test):
        return asking.select(F.explode(F.filter("keys", test)).alias("key")).distinct().join(listed, "key", "left_anti")

    is_listed = bloom_cascade(listed.select("key"), unlisted)
    allowed = listed.where("verdict = 'allow'").select("key")
    is_blocked = bloom_cascade(listed.where("verdict = 'block'").select("key"), lambda test: allowed.where(test(F.col("key"))))
    fitting = F.transform(F.filter("keys", is_listed), lambda k: F.struct(F.length(k).alias("n"), F.instr(k, "/").alias("slash"), k.alias("key")))
    return asking.withColumn("rule", F.array_max(fitting)["key"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(F.col("rule").isNotNull() & is_blocked(F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )


def run_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
