"""Export rows as request bodies for the source's bulk endpoints and generate linked sample data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.entities import COMPANIES, CONTACTS, Entity
from lockstep.files import Folder
from lockstep.functions.draws import RandomColumnGenerator
from lockstep.functions.text import derive_domain, derive_email
from lockstep.operators import samples
from lockstep.operators.batches import (
    BATCH_SIZE,
    pack_batches,
    summarise_export,
    unpack_batches,
)
from lockstep.sources.outbox import read_batches, write_batches
from lockstep.sources.table import Table
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def export_batches(
    outbox: Folder, entity: Entity, drafts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write drafts as request bodies to ``outbox/<entity>`` and read the batches back."""
    path = (outbox / entity.name).path
    write_batches(pack_batches(drafts, entity, batch_size), path)
    return read_batches(outbox.spark, path)


def count_written(entity: Entity, drafts: DataFrame, batches: DataFrame) -> int:
    """Log the written and requested record counts, and return the number written."""
    summary = summarise_export(drafts, batches).first()
    log.info(
        "%s: wrote %d of %d records", entity.name, summary.written, summary.requested
    )
    return summary.written


def load_linked_records(
    outbox: Folder, company_drafts: DataFrame, contact_drafts: DataFrame, seed: int
) -> DataFrame:
    """Export named companies with derived domains, then contacts, each assigned to a company.

    Companies are sampled from the written files to preserve referential integrity. If none were
    exported, each contact gets a synthetic company. Returns the linked contacts.
    """
    named_companies = company_drafts.where("name IS NOT NULL")
    company_batches = export_batches(
        outbox,
        COMPANIES,
        named_companies.withColumn("domain", derive_domain("name", "row_no")),
    )
    n_companies = count_written(COMPANIES, company_drafts, company_batches)

    contacts = contact_drafts.drop("email", "company")
    if n_companies:
        parent_companies = unpack_batches(company_batches).selectExpr(
            f"(batch_no - 1) * {BATCH_SIZE} + position - 1 AS parent_index",
            "row_no AS company_row_no",
            "properties.name AS company",
            "properties.domain AS domain",
        )
        linked_contacts = samples.assign_parent(
            contacts, parent_companies, n_companies, seed
        )
    else:
        linked_contacts = contacts.select(
            "*",
            F.lit(None).cast("bigint").alias("company_row_no"),
            samples.company_name(RandomColumnGenerator(seed, F.col("row_no"))).alias(
                "company"
            ),
        ).withColumn("domain", derive_domain("company", "row_no"))

    links_path = (outbox / "links").path
    linked_contacts = linked_contacts.withColumn(
        "email", derive_email("firstname", "lastname", "row_no", "domain")
    )
    linked_contacts.write.parquet(links_path)
    stored_contacts = outbox.spark.read.schema(linked_contacts.schema).parquet(
        links_path
    )
    count_written(
        CONTACTS, contact_drafts, export_batches(outbox, CONTACTS, stored_contacts)
    )
    return stored_contacts


def _sample_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table(f"sample_{entity.name}", key=("row_index",))


def write_sample_companies(
    warehouse: Warehouse, n_companies: int, seed: int
) -> DataFrame:
    """Generate the ``sample_companies`` table and read it back."""
    table = _sample_table(warehouse, COMPANIES)
    table.replace(
        samples.generate_companies(warehouse.spark, n_companies, seed), unique=True
    )
    return table.read()


def write_sample_contacts(
    warehouse: Warehouse, n_contacts: int, n_companies: int, seed: int
) -> DataFrame:
    """Generate ``sample_companies`` and linked ``sample_contacts``, and return the contacts."""
    write_sample_companies(warehouse, n_companies, seed)
    table = _sample_table(warehouse, CONTACTS)
    table.replace(
        samples.generate_contacts(warehouse.spark, n_contacts, n_companies, seed),
        unique=True,
    )
    return table.read()


def export_samples(warehouse: Warehouse, outbox: Folder) -> None:
    """Write the sample tables as request bodies, companies first."""
    for entity in (COMPANIES, CONTACTS):
        drafts = (
            _sample_table(warehouse, entity)
            .read()
            .withColumnRenamed("row_index", "row_no")
        )
        count_written(entity, drafts, export_batches(outbox, entity, drafts))
