"""Fuzzy matching of a contact's free-text company name to the most likely company record.

Each name produces a few blocking keys that it shares with its close variants. The companies in a
block are pruned to those that could score highest, each distinct spelling is joined on its keys,
and the resulting candidates are scored by edit distance. This avoids all-pairs comparisons on hot
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY
from lockstep.functions.text import email_domain, match_key
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.frames import union_all
from lockstep.operators.skew import HotKeys, lookup_join
from lockstep.operators.tombstones import active_rows
from lockstep.scratch import Scratch

# Name matching methods, in descending order of confidence.
NAME_METHODS = ("same_name", "former_name", "shortened", "misspelt")

_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinoooooouuuuyy"
_LEGAL_FORMS = (
    "inc|ltd|llc|plc|corp|gmbh|ag|s a|co op|co|group|and partners|and sons|and co"
)


def normalize_company_name(name: Column | str) -> Column:
    """Lowercase a company name and strip accents, punctuation and legal suffixes."""
    unaccented = F.translate(F.lower(name), _ACCENTED, _UNACCENTED)
    words = F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.regexp_substr(words, F.lit(f"^.+?(?=(?: (?:{_LEGAL_FORMS})){{0,2}}$)"))


def _extract_host(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^(?:https?://)?(?:www\.)?|/.*$", "")


def _similarity(left_col: str, right_col: str, max_edits: int | None = None) -> Column:
    """Return Levenshtein similarity from 0 to 1. Runs in linear time if ``max_edits`` is set."""
    distance = F.levenshtein(left_col, right_col, max_edits)
    return 1 - distance / F.greatest(F.length(left_col), F.length(right_col))


def _blocking_keys(
    names: DataFrame, method: str, key_expr: str = "replace(core, ' ', '')"
) -> DataFrame:
    """Add a blocking key hashed from ``key_expr``, which defaults to the name without spaces."""
    rank = NAME_METHODS.index(method)
    return names.selectExpr("*", f"{rank} AS method", f"xxhash64({key_expr}) AS key")


def _typo_keys(names: DataFrame) -> DataFrame:
    """Generate blocking keys for each name and its single-character deletions.

    ``cut`` is the deleted position, and a doubled letter yields only one deletion. Two names share
    a key if one letter was inserted, deleted, substituted or moved.
    """
    deletions = names.withColumn("cut", F.expr("explode(sequence(0, length(core)))"))
    deletions = deletions.where(
        "cut = 0 OR substr(core, cut, 1) <> substr(core, cut + 1, 1)"
    )
    return _blocking_keys(
        deletions, "misspelt", "concat(left(core, cut), substr(core, cut + 2))"
    )


def _prefix_keys(names: DataFrame) -> DataFrame:
    """Generate blocking keys for prefixes that cover at least the first word or half the name."""
    min_length = (
        "least(length(substring_index(core, ' ', 1)), int(ceil(length(core) / 2)))"
    )
    prefixes = names.selectExpr(
        "*", f"explode(sequence({min_length}, length(core))) AS kept"
    )
    return _blocking_keys(
        prefixes, "shortened", "replace(left(core, kept), ' ', '')"
    ).drop("kept")


def _company_keys(companies: DataFrame) -> DataFrame:
    """Return all blocking keys for each company as ``id, core, host, cut, method, key``."""
    companies = companies.withColumn("cut", F.lit(0))
    names = companies.where("core IS NOT NULL")
    # A renamed company tends to keep its domain, which still contains the old name.
    former_names = (
        companies.withColumn(
            "former", normalize_company_name(F.regexp_replace("host", r"\d*\..*$", ""))
        )
        .where("former IS NOT NULL AND former IS DISTINCT FROM core")
        .selectExpr(KEY, "former AS core", "host", "cut")
    )
    exact_keys = [
        _blocking_keys(names, "same_name"),
        _blocking_keys(former_names, "former_name"),
    ]
    return union_all(
        [*exact_keys, _prefix_keys(names), _typo_keys(names.unionByName(former_names))]
    )


def _best_candidates(
    contacts: DataFrame, companies: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return the ``best`` company and an ``ambiguous`` flag per ``core`` and ``extra_keys``."""
    names = (
        contacts.select("core", *extra_keys)
        .dropna()
        .distinct()
        .withColumn("cut", F.lit(0))
    )
    full_name_keys = [_blocking_keys(names, method) for method in NAME_METHODS[:-1]]
    join_keys = ["method", "key", *extra_keys]
    # Among company names with the same key and cut, the shortest is a closest match to the input.
    index = (
        _company_keys(companies)
        .groupBy(*join_keys, "cut")
        .agg(
            F.expr(f"min(struct(length(core), {KEY}, core)) AS firm"),
            F.min(KEY).alias("first"),
            F.max(KEY).alias("last"),
        )
    )
    is_typo = F.col("method") == NAME_METHODS.index("misspelt")
    score = F.when(is_typo, _similarity("core", "firm.core", max_edits=2))
    return (
        union_all([*full_name_keys, _typo_keys(names)])
        .drop("cut")
        .join(index, join_keys)
        .withColumn("score", score.otherwise(_similarity("core", "firm.core")))
        .where("score > 0")
        .groupBy("core", *extra_keys)
        .agg(
            F.expr(
                f"min(struct(method, -score AS loss, firm.{KEY} AS company_id, score)) AS best"
            ),
            F.expr(
                "min(struct(method, first)).first <> max(struct(-method, last)).last AS ambiguous"
            ),
        )
    )


def fuzzy_link(
    contacts: DataFrame, companies: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return one row per active contact with a company name, linked to the best active company.

    ``matched_by`` is the first of ``NAME_METHODS`` that finds candidates, and ``score`` is the name
    similarity from 0 to 1. Short names are also matched, but score low if they differ. If there are
    several candidates, one matching the contact's ``email_domain`` is preferred; otherwise the most
    similar is chosen and marked ``ambiguous``. Only names with no candidates fall back to matching
    on the domain alone.
    """
    active_companies = scratch.keep(
        active_rows(collapse_max(companies)).select(
            KEY,
            normalize_company_name("name").alias("core"),
            _extract_host(match_key("domain")).alias("host"),
        )
    )
    active_contacts = scratch.keep(
        active_rows(collapse_max(contacts))
        .where("trim(company) <> ''")
        .select(
            KEY,
            "company",
            normalize_company_name("company").alias("core"),
            email_domain("email").alias("host"),
        )
    )
    name_matches = scratch.keep(
        lookup_join(
            active_contacts, _best_candidates(active_contacts, active_companies), "core"
        )
    )
    host_matches = _best_candidates(
        name_matches.where("ambiguous"), active_companies, "host"
    )
    candidates = lookup_join(
        name_matches,
        host_matches.selectExpr("core", "host", "best AS local"),
        ["core", "host"],
    )
    host_lookup = active_companies.groupBy("host").agg(
        F.min(F.struct(KEY, "core")).alias("owner")
    )

    def build_link(matched_by: Column, id_col: str, score: Column) -> Column:
        company_id = F.col(id_col).alias("company_id")
        return F.struct(
            matched_by.alias("matched_by"), company_id, score.alias("score")
        )

    by_domain = F.lit("email_domain")
    by_name = F.get(F.lit(list(NAME_METHODS)), "best.method")
    best_link = (
        F.when(
            ~F.col("ambiguous"),
            build_link(by_name, "best.company_id", F.col("best.score")),
        )
        .when(
            F.expr("local.method = best.method"),
            build_link(by_domain, "local.company_id", F.col("local.score")),
        )
        .when(
            F.col("ambiguous"),
            build_link(F.lit("ambiguous"), "best.company_id", F.col("best.score")),
        )
        .when(
            F.isnotnull("owner"),
            build_link(by_domain, "owner.id", _similarity("core", "owner.core")),
        )
    )
    joined = lookup_join(
        candidates, host_lookup, "host", hot=HotKeys.find(active_contacts, "host")
    )
    links = joined.withColumn("link", best_link).select(KEY, "company", "link.*")
    return links.fillna({"matched_by": "none"})
