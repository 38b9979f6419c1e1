"""Record linkage queries that match contacts to companies and to other contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lockstep.entities import COMPANIES, CONTACTS
from lockstep.operators import links
from lockstep.operators.clusters import cluster_contacts
from lockstep.operators.fuzzy import fuzzy_link
from lockstep.scratch import Scratch
from lockstep.sources.inputs import DataFolder


def contact_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each active contact to a company by email domain, falling back to company name."""
    data = DataFolder(spark, data_dir)
    return links.link_to_companies(data.table(CONTACTS), data.table(COMPANIES))


def fuzzy_company_links(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Link each active contact to its most likely company using fuzzy matching."""
    data = DataFolder(spark, data_dir)
    return fuzzy_link(
        data.table(CONTACTS), data.table(COMPANIES), scratch or Scratch(spark)
    )


def company_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and deleted contacts per company and flag deletions that left orphans."""
    data = DataFolder(spark, data_dir)
    return links.count_contacts_per_company(data.table(CONTACTS), data.table(COMPANIES))


def skip_known_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to create each contact draft or skip it because its email already exists."""
    data = DataFolder(spark, data_dir)
    return links.skip_known_emails(data.drafts(CONTACTS), data.table(CONTACTS))


def recreated_contacts(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Find deleted contacts that were recreated under a new id."""
    contacts = DataFolder(spark, data_dir).table(CONTACTS)
    return links.find_recreated(contacts, scratch or Scratch(spark))


def duplicate_contact_clusters(
    spark: SparkSession, data_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Cluster duplicate active contacts by shared email addresses and phone numbers."""
    contacts = DataFolder(spark, data_dir).table(CONTACTS)
    return cluster_contacts(contacts, scratch or Scratch(spark))
