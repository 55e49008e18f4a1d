"""URL filter: site rules first, then association rules mined from the urls that site rules block.

A site rule names a host with its subdomains and the beginning of a path. Most urls meet
none. For them, FP-growth looks for combinations of host and path tokens that nearly
always come with a block, over all urls; one that no site rule blocks counts against a
combination. Rules that pass the support and confidence bounds are stored under their
rarest token, so that a url is compared only with rules that share such a token.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzboard.llm.common import lower_ascii, read_table, stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCKED = "verdict:block"


class SiteRule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a null or a text without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def site_rule(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, else null."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.text))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<text:string,verdict:string>"))


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct host labels and path segments, each marked with where it stands."""
    part = lambda text, sep, mark: F.transform(
        F.filter(F.split(text, sep), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x)
    )
    return F.array_sort(F.array_distinct(F.concat(part(host, r"\.", "host:"), part(path, "/", "path:"))))


def mine_rules(urls: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token combinations that come with a block: ``tokens``, ``confidence`` and the ``rarest`` token.

    ``urls`` has ``tokens`` and ``blocked``. Repeated urls count once, with all of their tokens; the
    support bound keeps rare tokens out of combinations. Without a blocked url there are no rules.
    """
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    baskets = urls.select(items.alias("items")).distinct()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(
        F.monotonically_increasing_id().alias("rule"), F.col("antecedent").alias("tokens"), "confidence"
    )
    rules = stored(rules, "url-rules")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.select("rule", F.explode("tokens").alias("token"))
        .join(single, "token")
        .groupBy("rule")
        .agg(F.min(F.struct("freq", "token")).getField("token").alias("rarest"))
    )
    return stored(rules.join(rarest, "rule").select("tokens", "confidence", "rarest"), "url-rule-index")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` lists of ``urls`` that hold all tokens of a rule, with the best ``confidence``."""
    index = rules.select(F.col("rarest").alias("token"), F.col("tokens").alias("needed"), "confidence")
    return (
        urls.select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[SiteRule, ...] = SITE_RULES,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to pages by their ``url``.

    ``rule`` is the site rule that decided, else null; ``confidence`` that of the mined rule,
    else null. Null, empty and malformed urls have no tokens and are allowed. Columns of
    ``pages`` with these names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "confidence", "tokens", "site"]
    parts = pages.drop(*added).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    known = parts.withColumns(
        {"tokens": url_tokens(F.col("host"), F.col("path")), "site": site_rule(F.col("host"), F.col("path"), rules)}
    )
    urls = known.select("tokens", F.coalesce(F.col("site.verdict") == "block", F.lit(False)).alias("blocked"))
    mined = mine_rules(urls, min_support, min_confidence)
    matched = match_rules(known.where(F.col("site").isNull()), mined)
    return (
        known.join(matched, "tokens", "left")
        .withColumn("confidence", F.when(F.col("site").isNull(), F.col("confidence")))
        .withColumn("rule", F.col("site.text"))
        .withColumn(
            "verdict",
            F.coalesce("site.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")),
        )
        .drop("tokens", "site")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's url."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "confidence")
