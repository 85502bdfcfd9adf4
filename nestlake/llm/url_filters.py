"""Allow and block rules for URLs, looked up by token instead of tried one by one.

Every rule is a regular expression over ``host + path`` together with the
literal tokens that any matching URL must contain.  A rule is filed under the
one of its tokens that is rarest among the URLs at hand.  The tokens of a URL
fetch candidate rules by a hash join, and only those run their expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.llm.columns import ascii_lower
from nestlake.sources.tables import read_table

#: What separates the tokens of a host and a path.
TOKEN_BREAK = r"[\x00-/:-@\[-`{-\x7F]+"


@dataclass(frozen=True)
class UrlRule:
    """``action`` for URLs that match ``pattern``; ``tokens`` occur in each of them as whole tokens.

    ``rule`` names a host and path rule; pattern rules have none and yield to those.
    """

    action: str
    pattern: str
    tokens: tuple[str, ...]
    rule: str | None = None

    def __post_init__(self) -> None:
        if not self.tokens:
            raise ValueError("a rule needs a literal token to be found by")


def host_rule(action: str, place: str) -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start as given, like ``example.org/en/``."""
    host, _, path = place.partition("/")
    text = f"{host}/{path}"
    complete = re.split(TOKEN_BREAK, text)[:-1]  # the last may go on in the URL
    return UrlRule(action, rf"^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(t for t in complete if t), text)


def word_rule(action: str, *words: str) -> UrlRule:
    """A rule for hosts with a label that holds the words in this order, joined by hyphens."""
    return UrlRule(action, rf"^([^/]*[.-])?{'-'.join(map(re.escape, words))}([.-]|/|$)", words)


#: Words that, as a whole part of a host's name, mark it as one of these.
BLOCKED_WORDS = {
    "pharmacy": "pharmacy pharma pills viagra cialis drugstore",
    "advertising": "ads adserver adservice advertising banners popunder",
    "tracking": "tracker trackers tracking telemetry",
    "gambling": "casino casinos bet bets betting gambling poker jackpot lottery",
    "adult": "adult porn porno xxx escorts camgirls",
    "spam": "spam",
}

RULES = (
    host_rule("allow", "org/"),
    host_rule("block", "example.org/es/"),
    host_rule("block", "example.org/en/1"),
    host_rule("allow", "com/fr/"),
    host_rule("block", "com/de/"),
    *(word_rule("block", word) for words in BLOCKED_WORDS.values() for word in words.split()),
)


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``(key, url, host, path, rule, verdict)``, one row per distinct key and URL.

    Among host rules that fit, the longest wins; without one, a fitting pattern
    rule blocks or allows; without any, the URL is allowed.  A null URL, or one
    without ``://``, has an empty host and path and is allowed.

    Tokens are counted before they are shuffled, and the index, which has a row
    per rule, goes to every task.  So a token in most URLs makes no hot key.
    """
    spark = pages.sparkSession
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    parts = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    place = F.concat("host", "path")
    tokens = parts.withColumn("token", F.explode(F.array_distinct(F.split(place, TOKEN_BREAK))))

    listed = spark.createDataFrame(
        [(i, r.action, r.pattern, r.rule, list(r.tokens)) for i, r in enumerate(rules)],
        "id int, action string, pattern string, rule string, tokens array<string>",
    )
    anchors = listed.select("id", F.explode("tokens").alias("token"))
    seen = tokens.groupBy("token").count()
    rarest = (
        anchors.join(seen, "token", "left")
        .groupBy("id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token"))
    )
    index = listed.drop("tokens").join(rarest, "id")

    fits = F.col("pattern").isNotNull() & F.expr("concat(host, path) rlike pattern")
    rank = F.when(
        fits, F.struct(F.coalesce(F.char_length("rule"), F.lit(-1)).alias("length"), -F.col("id"), "action", "rule")
    )
    return (
        tokens.join(F.broadcast(index), "token", "left")  # no larger than the list of rules
        .groupBy("key", "url", "host", "path")
        .agg(F.max(rank).alias("best"))
        .select(
            F.col("key").alias(key),
            F.col("url").alias(url),
            "host",
            "path",
            "best.rule",
            F.coalesce("best.action", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark, root: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return judge_urls(read_table(spark, root, "pages")).select("page_id", "host", "path", "rule", "verdict")
