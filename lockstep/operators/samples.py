"""Generate synthetic companies and contacts at any scale for test accounts and load tests.

Values depend only on the seed and row index, so the output is reproducible on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.draws import RandomColumnGenerator
from lockstep.functions.text import derive_domain, derive_email

# Industry codes that the CRM accepts.
INDUSTRIES = """
    ACCOUNTING AIRLINES_AVIATION ALTERNATIVE_MEDICINE ANIMATION APPAREL_FASHION
    ARCHITECTURE_PLANNING ARTS_AND_CRAFTS AUTOMOTIVE AVIATION_AEROSPACE BANKING BIOTECHNOLOGY
    BROADCAST_MEDIA BUILDING_MATERIALS BUSINESS_SUPPLIES_AND_EQUIPMENT CAPITAL_MARKETS CHEMICALS
    CIVIC_SOCIAL_ORGANIZATION CIVIL_ENGINEERING COMMERCIAL_REAL_ESTATE COMPUTER_NETWORK_SECURITY
    COMPUTER_GAMES COMPUTER_HARDWARE COMPUTER_NETWORKING COMPUTER_SOFTWARE INTERNET CONSTRUCTION
    CONSUMER_ELECTRONICS CONSUMER_GOODS CONSUMER_SERVICES COSMETICS DESIGN EDUCATION_MANAGEMENT
    E_LEARNING ELECTRICAL_ELECTRONIC_MANUFACTURING ENTERTAINMENT ENVIRONMENTAL_SERVICES
    EVENTS_SERVICES FACILITIES_SERVICES FINANCIAL_SERVICES FOOD_BEVERAGES FOOD_PRODUCTION
    FUND_RAISING INFORMATION_TECHNOLOGY_AND_SERVICES MARKETING_AND_ADVERTISING DEFENSE_SPACE
""".split()

# Job titles for synthetic contacts.
JOB_TITLES = (
    "Procurement Lead",
    "Field Engineer",
    "Payroll Specialist",
    "Clinic Administrator",
    "Head of Logistics",
    "Research Chemist",
    "Store Supervisor",
    "Legal Counsel",
    "Training Coordinator",
    "Master Brewer",
)

# Synthetic name components. None contains a digit, so appending an index makes a name unique.
_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstvz" for vowel in "aeiou"]
_BUSINESS_TYPES = "Analytics Brewing Cargo Design Energy Foods Labs Media Metals Systems Textiles".split()
_LEGAL_FORMS = ("", " Ltd.", ", Inc.", " Group", " and Sons", " LLC")


def _generate_word(
    rng: RandomColumnGenerator, label: str, n_syllables: int, suffixes: str
) -> Column:
    syllables = [
        rng.choice(f"{label} syllable {i}", _SYLLABLES) for i in range(n_syllables)
    ]
    return F.initcap(
        F.concat(*syllables, rng.choice(f"{label} ending", suffixes.split()))
    )


def company_name(rng: RandomColumnGenerator) -> Column:
    """Generate a synthetic company name."""
    stem = _generate_word(rng, "company", 3, "n r x l s m")
    sector = rng.choice("trade", _BUSINESS_TYPES)
    suffix = rng.choice("legal form", _LEGAL_FORMS)
    return F.concat(stem, F.lit(" "), sector, suffix)


def generate_companies(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Generate ``n_rows`` companies, each with a ``row_index`` and a unique domain."""
    rng = RandomColumnGenerator(seed, F.col("row_index"))
    companies = (
        spark.range(n_rows).toDF("row_index").withColumn("name", company_name(rng))
    )
    return companies.withColumns(
        {
            "domain": derive_domain("name", "row_index"),
            "industry": rng.choice("industry", INDUSTRIES),
            "city": _generate_word(rng, "city", 2, "ton ford haven bury mouth dale"),
            "country": _generate_word(rng, "country", 1, "landia ria vania"),
        }
    )


def generate_contacts(
    spark: SparkSession, n_rows: int, n_companies: int, seed: int
) -> DataFrame:
    """Generate ``n_rows`` contacts, each at one of ``n_companies`` generated from the same seed.

    Company attributes are derived from the company index, which avoids a join. If ``n_companies``
    is 0, each contact gets its own synthetic company and a null ``company_index``.
    """
    rng = RandomColumnGenerator(seed, F.col("row_index"))
    company_idx = (
        rng.below("employer", n_companies)
        if n_companies
        else F.lit(None).cast("bigint")
    )
    company_key = F.coalesce("company_index", "row_index")
    # +999 is an unassigned country calling code.
    phone = F.format_string("+999 %010d", rng.below("phone", 10**10))
    contacts = (
        spark.range(n_rows)
        .toDF("row_index")
        .withColumns(
            {
                "firstname": _generate_word(rng, "first name", 2, "n l ra s th"),
                "lastname": _generate_word(
                    rng, "last name", 2, "son ley ski rez man ndo"
                ),
                "company_index": company_idx,
            }
        )
        .withColumn("company", company_name(RandomColumnGenerator(seed, company_key)))
    )
    domain = derive_domain("company", company_key)
    return contacts.select(
        "row_index",
        derive_email("firstname", "lastname", "row_index", domain).alias("email"),
        "firstname",
        "lastname",
        phone.alias("phone"),
        rng.choice("job title", JOB_TITLES).alias("jobtitle"),
        "company",
        "company_index",
    )


def assign_parent(
    children: DataFrame, parents: DataFrame, n_parents: int, seed: int
) -> DataFrame:
    """Join each child, identified by ``row_no``, to a parent chosen uniformly at random.

    ``parents`` must be numbered from 0 to ``n_parents - 1`` by ``parent_index``.
    """
    parent_index = RandomColumnGenerator(seed, F.col("row_no")).below(
        "parent", n_parents
    )
    joined = children.withColumn("parent_index", parent_index).join(
        parents, "parent_index"
    )
    return joined.drop("parent_index")
