"""URL filters: many pattern rules, few regular expressions run.

Every rule is indexed by its rarest literal token. A URL looks up its own
tokens in that index, and only the rules it finds are matched in full.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """Decides about a host, its subdomains and the paths that start so."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs that hold a pattern: ``*`` stands for any characters, and
    ``^`` for a separator or the end; everything else is literal."""

    pattern: str


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)

# Addresses of advertising, tracking, gambling and adult sites.
PATTERN_RULES = tuple(PatternRule(p) for p in (
    "^ads-track.", "^adserver.", "^doubleclick.", "^banner-ads.", "^tracker.", "^telemetry.",
    "/ads/*/click^", "/affiliate/*/redirect^", "^online-casino.", "^casino-bonus.", "^free-porn.", "^cheap-pills.", "^online-pharmacy.",
    "^xxx-videos.", "^adult-webcam.",
))


def site_regex(rule: SiteRule) -> str:
    return rf"^([^/?#]*\.)?{re.escape(rule.host)}(?=/|$){re.escape(rule.path)}"


def pattern_regex(rule: PatternRule) -> str:
    parts = {"*": ".*", "^": r"(^|[^a-z0-9_.%-]|$|(?<=\.))"}
    return "".join(parts.get(c, re.escape(c)) for c in rule.pattern)


def whole_tokens(pattern: str) -> list[str]:
    """Runs of letters and digits that any matching address holds as a whole
    token: those with a literal separator on both sides."""
    return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", pattern.lower())


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^?#]*", 0)
    host = F.regexp_extract(rest, "^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.translate(text, UPPER, LOWER), "[^a-z0-9]+"),
                                     lambda t: t != ""))


def url_filter(pages: DataFrame, sites: Sequence[SiteRule] = SITE_RULES,
               patterns: Sequence[PatternRule] = PATTERN_RULES, url: str = "url") -> DataFrame:
    """``pages`` with a struct column ``url_check``: host, path, rule (the site
    rule that decides, else null), pattern (the pattern that blocks, else null)
    and verdict (``allow`` or ``block``).

    The longest fitting site rule wins; where none fits, an address is blocked
    when a pattern matches. How rare a token is, is counted over all pages. A
    null URL or one without ``://`` has an empty host and path and is allowed.
    A rule without a whole literal token can't be indexed and is refused. A
    column already named ``url_check`` is replaced.
    """
    spark = pages.sparkSession
    rows = [(r.name, r.verdict, True, len(r.name), site_regex(r), whole_tokens(f"/{r.host}/") + whole_tokens(r.path))
            for r in sites]
    rows += [(r.pattern, "block", False, len(r.pattern), pattern_regex(r), whole_tokens(r.pattern))
             for r in patterns]
    if missing := [r[0] for r in rows if not r[5]]:
        raise ValueError(f"rules without a whole literal token: {missing}")
    host, path = address(F.col(url))
    checked = pages.withColumn("url_check", F.struct(host.alias("host"), path.alias("path")))
    here = F.concat(F.col("url_check.host"), F.col("url_check.path"))

    known = sorted({t for r in rows for t in r[5]})
    seen = {r["t"]: r["n"] for r in
            checked.select(F.explode(F.filter(tokens(here), lambda t: t.isin(known))).alias("t"))
            .groupBy("t").agg(F.count("*").alias("n")).collect()}      # a row per rule token at most
    index: dict[str, list] = {}
    for name, verdict, site, length, regex, literal in rows:
        rarest = min(literal, key=lambda t: (seen.get(t, 0), t))
        index.setdefault(rarest, []).append((name, verdict, site, length, regex))

    # The tokens of distinct addresses meet the index in a join; a rule table
    # is small, so Spark sends it to the tasks by its measured size.
    table = spark.createDataFrame(
        [(t, *r) for t, rs in index.items() for r in rs],
        "token string, name string, verdict string, site boolean, length int, regex string")
    addresses = checked.select(here.alias("_address")).distinct()
    hits = (addresses.select("_address", F.explode(tokens(F.col("_address"))).alias("token"))
            .join(table, "token").where("_address rlike regex")
            .groupBy("_address")
            .agg(F.max(F.when(F.col("site"), F.struct("length", "name", "verdict"))).alias("_site"),
                 F.min(F.when(~F.col("site"), F.col("name"))).alias("_pattern")))
    pattern = F.when(F.col("_site").isNull(), F.col("_pattern"))
    verdict = F.coalesce(F.col("_site.verdict"), F.when(pattern.isNotNull(), F.lit("block")), F.lit("allow"))
    return (checked.withColumn("_address", here).join(hits, "_address", "left")
            .withColumn("url_check", F.struct(
                "url_check.host", "url_check.path", F.col("_site.name").alias("rule"),
                pattern.alias("pattern"), verdict.alias("verdict")))
            .drop("_address", "_site", "_pattern"))
