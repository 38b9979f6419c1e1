"""Record linkage by name, email and domain, since the source has no foreign keys.

Each lookup table is first aggregated to one row per join key, so a placeholder email or an email
domain shared by millions of rows never causes a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import KEY
from lockstep.functions.text import email_domain, match_key
from lockstep.operators.duplicates import collapse_max
from lockstep.operators.ordering import Timelines
from lockstep.operators.skew import HotKeys, lookup_join
from lockstep.operators.tombstones import active_rows, is_tombstone
from lockstep.scratch import Scratch


def link_to_companies(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Link each active contact to an active company by email domain, falling back to name.

    If several companies match, ``company_id`` is the smallest of their ``n_candidates`` ids.
    """
    active_companies = active_rows(collapse_max(companies))
    join_keys = {"domain": email_domain("email"), "name": match_key("company")}
    linked = (
        active_rows(collapse_max(contacts))
        .withColumns(join_keys)
        .select(KEY, *join_keys)
    )
    for column, key_expr in join_keys.items():
        candidates = active_companies.groupBy(match_key(column).alias(column)).agg(
            F.expr(
                f"struct('{column}' AS via, min({KEY}) AS first, count(*) AS n) AS by_{column}"
            )
        )
        linked = lookup_join(
            linked, candidates, column, hot=HotKeys.find(contacts, key_expr)
        )
    return linked.withColumn("link", F.coalesce("by_domain", "by_name")).selectExpr(
        KEY,
        "domain AS email_domain",
        "coalesce(link.via, 'none') AS matched_by",
        "link.first AS company_id",
        "coalesce(link.n, 0) AS n_candidates",
    )


def count_contacts_per_company(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Count contacts per company by email domain; flag deleted companies with active contacts."""
    domain_counts = (
        collapse_max(contacts)
        .groupBy(email_domain("email").alias("domain"))
        .agg(
            F.count_if(~is_tombstone()).alias("active"),
            F.count_if(is_tombstone()).alias("gone"),
        )
    )
    domain = match_key("domain")
    company_domains = collapse_max(companies).select(
        KEY, domain.alias("domain"), is_tombstone().alias("company_deleted")
    )
    return lookup_join(
        company_domains, domain_counts, "domain", hot=HotKeys.find(companies, domain)
    ).selectExpr(
        *company_domains.columns,
        "coalesce(active, 0) AS active_contacts",
        "coalesce(gone, 0) AS deleted_contacts",
        "company_deleted AND active_contacts > 0 AS has_orphans",
    )


def skip_known_emails(drafts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Classify drafts as ``no_email``, ``exists`` (in an active row), ``repeat`` or ``create``."""
    email_key = match_key("email").alias("email_key")
    draft_emails = drafts.select("row_no", email_key)
    existing_emails = active_rows(contacts).select(KEY, email_key)
    first_occurrences = (
        draft_emails.unionByName(existing_emails, allowMissingColumns=True)
        .groupBy("email_key")
        .agg(F.min("row_no").alias("first_row_no"), F.min(KEY).alias("existing_id"))
    )
    decision = """CASE
      WHEN email_key IS NULL THEN 'no_email'
      WHEN existing_id IS NOT NULL THEN 'exists'
      WHEN row_no > first_row_no THEN 'repeat'
      ELSE 'create'
    END"""
    return lookup_join(draft_emails, first_occurrences, "email_key").selectExpr(
        "row_no", "email_key", f"{decision} AS decision", "existing_id"
    )


def find_recreated(contacts: DataFrame, scratch: Scratch) -> DataFrame:
    """Match tombstones to the first active contact created later with the same email."""
    contact_emails = scratch.keep(
        collapse_max(contacts)
        .withColumns({"email_key": match_key("email"), "deleted": is_tombstone()})
        .select(KEY, "email_key", "created_at", "deleted", "deleted_at")
        .dropna(subset=["email_key", "created_at"])
    )
    first_active = F.expr(
        f"min(IF(deleted, NULL, struct({KEY}, created_at))) AS living"
    )
    timelines = Timelines.of(contact_emails, "email_key", "created_at").per_time(
        first_active
    )
    join_keys = ["email_key", "created_at"]
    successors = timelines.with_next("successor", "living").rows.where(
        "successor IS NOT NULL"
    )
    tombstones = contact_emails.where("deleted")
    return lookup_join(tombstones, successors, join_keys, "inner").selectExpr(
        KEY,
        "email_key",
        "deleted_at",
        f"successor.{KEY} AS new_id",
        "successor.created_at AS new_created_at",
    )
