"""Corrections over the fact lines: one name per customer, the right region per city, each line once.

The fact table keeps every delivery of a line as it came. These functions build the conformed view of it that a business report may
prefer; they never change the fact table itself.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_kpi.functions.text import normal_name, tidy_name
from retail_kpi.operators import cleaning
from retail_kpi.operators.fact_sql import FACT_SALES_CTE
from retail_kpi.operators.lookups import sized_broadcast
from retail_kpi.operators.versions import latest_versions
from retail_kpi.schema import FACT_COLUMNS
from retail_kpi.session import cut_lineage
from retail_kpi.sources.tables import nan_to_null


def customer_identity_map(fact: DataFrame) -> DataFrame:
    """The canonical name of each spelling of a customer's name.

    Spellings belong to one customer if they differ only in case, Unicode form or white space. The canonical name is the
    tidy spelling that most lines carry; of equally common ones, the greatest by code point. Lines are counted per exact spelling
    first, so only distinct spellings pass through Python.
    """
    spellings = fact.where("customer_name IS NOT NULL").groupBy("customer_name").agg(F.count(F.lit(1)).alias("lines"))
    named = spellings.select("customer_name", "lines", tidy_name(F.col("customer_name")).alias("tidy"), normal_name(F.col("customer_name")).alias("normal"))
    weight = F.sum("lines").over(Window.partitionBy("normal", "tidy"))
    best = F.max(F.struct("weight", "tidy")).over(Window.partitionBy("normal"))
    return named.withColumn("weight", weight).select("customer_name", best["tidy"].alias("canonical_name"))


def with_canonical_names(fact: DataFrame, names: DataFrame) -> DataFrame:
    """The lines with each customer name replaced by its canonical one; names that the map lacks stay."""
    known = names.select(F.col("customer_name").alias("spelling"), "canonical_name")
    joined = fact.join(sized_broadcast(known), F.col("customer_name") == F.col("spelling"), "left")
    return joined.withColumn("customer_name", F.coalesce("canonical_name", "customer_name")).select(*fact.columns)


def with_territory(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Add ``territory``, the city and region that the lookup has for the line's city, or null.

    A city that the lookup lacks is looked up once more without its outer spaces.
    """
    found = lines
    for name, city in (("exact", F.col("city")), ("trimmed", F.trim("city"))):
        lookup = territories.select(F.col("city").alias(f"{name}_city"), F.struct("city", "region").alias(name))
        found = found.join(sized_broadcast(lookup), city == F.col(f"{name}_city"), "left")
    return found.select(*lines.columns, F.coalesce("exact", "trimmed").alias("territory"))


def _wrong_region() -> Column:
    return F.col("territory").isNotNull() & ~F.col("region").eqNullSafe(F.col("territory.region"))


def region_fixups(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """The region that the lookup proposes for each line whose region disagrees with its city."""
    return (with_territory(fact, territories).where(_wrong_region())
            .select("row_id", "extract_ts", "city", "region", F.col("territory.region").alias("proposed_region")))


def with_fixed_regions(fact: DataFrame, territories: DataFrame) -> DataFrame:
    """The lines with all proposed regions applied; everything else stays."""
    region = F.when(_wrong_region(), F.col("territory.region")).otherwise(F.col("region"))
    return with_territory(fact, territories).withColumn("region", region).select(*fact.columns)


def conform_fact_sales(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """The valid lines among the latest deliveries, with canonical customer names and the territory's city and region.

    A line whose latest delivery is invalid is left out, even if an earlier one was valid. Names are weighed over all valid deliveries.
    """
    names = cut_lineage(customer_identity_map(cleaning.build_fact(lines, columns=["customer_name"])))
    valid = nan_to_null(cleaning.filter_valid_sales(latest_versions(lines)))
    current = cleaning.add_derived_columns(cleaning.fill_missing_measures(valid))
    placed = with_territory(with_canonical_names(current, names), territories)
    return placed.withColumns({name: F.coalesce(F.col(f"territory.{name}"), F.col(name)) for name in ("city", "region")}).select(*FACT_COLUMNS)


# Fact lines with the territory of their city, exact or without outer spaces.
_PLACED_CTE = FACT_SALES_CTE + """
, placed AS (
    SELECT f.*, coalesce(e.city, t.city) AS known_city, coalesce(e.region, t.region) AS known_region
    FROM fact_sales f LEFT JOIN territories e ON e.city = f.city LEFT JOIN territories t ON t.city = trim(f.city)
)
"""

REGION_FIXUPS_SQL = _PLACED_CTE + """
SELECT row_id, extract_ts, city, region, known_region AS proposed_region
FROM placed WHERE known_city IS NOT NULL AND region IS DISTINCT FROM known_region
"""
