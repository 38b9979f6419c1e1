"""URL filtering by token-indexed rules, in built-in functions only.

Every rule is a regular expression together with the tokens (runs of ASCII letters and digits) that
any URL it matches must hold. It is indexed under the one that is rarest among the URLs. A URL's own
tokens fetch its candidate rules by an equi-join, and only those are run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.rows import LookupTable, nest_row, lower_ascii, unnest_row
from lockstep.operators.skew import lookup_join
from lockstep.scratch import Scratch

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_OR_SUBDOMAIN = r"^(?:[^/?]*\.)?"
_BOUNDARY = r"(?:[^a-z0-9]|^|\z)"
# A literal next to a wildcard, or at an open end, may be part of a longer token of the URL.
_WHOLE_TOKEN = r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
# Every URL has this token. It indexes the rules that have no other.
_ANY_TOKEN = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile rows of ``host, path, verdict``. Rows with a null or with an empty host are skipped.

    A rule fits its host and all subdomains if the URL's path starts with its own, which is empty or
    begins with a slash. Its name is host and path together.
    """
    host = lower_ascii(F.col("host"))
    path = F.col("path")
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit(r"(?![^/?])"),
        _escape_regex(path),
    )
    usable = sites.dropna(subset=["host", "path", "verdict"]).where(host != "")
    literals = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(usable, F.concat(host, path), regex, literals, is_site=True)


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of ``pattern, verdict``. Rows with a null are skipped.

    A pattern is sought in host, path and query, in either case. ``*`` stands for anything, ``^``
    for a separator or either end, and a leading ``||`` for the start of the host or of a label in
    it.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"^\|\|", ""))
    for sign, meaning in ((r"\*", ".*"), (r"\^", _BOUNDARY)):
        body = F.replace(body, F.lit(sign), F.lit(meaning))
    anchor = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    usable = patterns.dropna(subset=["pattern", "verdict"])
    return _compile_rules(
        usable, pattern, F.concat(F.lit("(?is)"), anchor, body), pattern, is_site=False
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, literals: Column, is_site: bool
) -> DataFrame:
    tokens = F.regexp_extract_all(lower_ascii(literals), F.lit(_WHOLE_TOKEN), 0)
    # Of several rules that fit, the greatest by these fields decides.
    outcome = F.struct(
        F.lit(is_site).alias("is_site"),
        F.length(name).alias("length"),
        "verdict",
        name.alias("name"),
    )
    return rules.select(
        outcome.alias("outcome"),
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_ANY_TOKEN)))
        .alias("tokens"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame, scratch: Scratch) -> DataFrame:
    """``token, outcome, regex``: each rule under its token that the fewest URLs hold."""
    choices = rules.select("outcome", "regex", F.explode("tokens").alias("token"))
    wanted = LookupTable.keep(choices.select("token").distinct(), scratch)
    counts = (
        wanted.join_to(url_tokens.select("token"), "token", "inner")
        .groupBy("token")
        .count()
    )
    rarity = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    return (
        lookup_join(choices, counts, "token")
        .groupBy("outcome", "regex")
        .agg(F.min_by("token", rarity).alias("token"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, scratch: Scratch, default: str = "allow"
) -> DataFrame:
    """Add ``host, path, rule, verdict, pattern`` to rows with a ``url``.

    ``rules`` is a union of ``site_rules`` and ``pattern_rules``. The longest site rule that fits
    decides and is named in ``rule``; failing that the longest pattern, named in ``pattern``;
    failing that ``default``. At equal length ``block`` beats ``allow``.

    The host follows the first ``://`` and has A to Z lower-cased. A null URL, or one without
    ``://``, has an empty host and path. Repeated URLs are matched once and all their rows stay; no
    rows give no rows. The rows are shuffled, so leave out page bodies that are not needed.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce("row.url", F.lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    rows = (
        nest_row(pages)
        .withColumns({"host": lower_ascii(host), "path": path})
        .withColumn("target", F.concat("host", "path", query))
    )
    tokens = F.array_union(
        F.split(lower_ascii(F.col("target")), "[^a-z0-9]+"), F.array(F.lit(_ANY_TOKEN))
    )
    targets = scratch.keep(rows.select("target").distinct())
    url_tokens = targets.withColumn("token", F.explode(tokens))
    outcomes = (
        LookupTable.keep(index_rules(rules, url_tokens, scratch), scratch)
        .join_to(url_tokens, "token", "inner")
        .where(F.regexp_like("target", F.col("regex")))
        .groupBy("target")
        .agg(F.max("outcome").alias("outcome"))
    )
    judged = lookup_join(rows, outcomes, "target").withColumns(
        {
            "rule": F.expr("IF(outcome.is_site, outcome.name, NULL)"),
            "verdict": F.coalesce("outcome.verdict", F.lit(default)),
            "pattern": F.expr("IF(outcome.is_site, NULL, outcome.name)"),
        }
    )
    return unnest_row(judged, "host", "path", "rule", "verdict", "pattern")
