"""Entity resolution for guests: find duplicate records that refer to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from staymart.catalog import job
from staymart.functions.measures import coalesce_zero
from staymart.functions.text import unicode_lower
from staymart.operators.components import connected_components
from staymart.operators.joins import join_lookup
from staymart.sources.extract import Extract


def find_duplicate_clusters(guests: DataFrame) -> DataFrame:
    """Cluster guests transitively by shared contacts and return each guest with its cluster's lowest id and size.

    Emails are compared trimmed and lowercased, and phones by their digits only. Blank emails and phones
    with no nonzero digit are placeholders and are ignored. Each guest is linked only to the lowest guest id
    with the same contact, so a contact shared by n records produces n edges rather than n squared.
    """
    email = nullif(unicode_lower(trim("email")), lit(""))
    phone = when(col("phone").rlike("[1-9]"), regexp_replace("phone", "[^0-9]+", ""))
    contacts = guests.select(
        "guest_id", posexplode(array(email, phone)).alias("kind", "contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("guest_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_lookup(contacts, shared_contacts, ["kind", "contact"]).select(
        "guest_id", "first_holder"
    )
    components = connected_components(edges).selectExpr(
        "node AS guest_id", "root AS master_guest_id"
    )
    master_id = coalesce("master_guest_id", "guest_id").alias("master_guest_id")
    members = guests.join(components, "guest_id", "left").select("guest_id", master_id)
    with_counts = join_lookup(
        members,
        components.groupBy("master_guest_id").count(),
        ["master_guest_id"],
        "left",
    )
    return with_counts.select(
        "guest_id",
        "master_guest_id",
        (coalesce_zero("count") + 1).alias("cluster_size"),
    )


@job
def guest_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster source guest records that are transitively linked by shared email addresses or phone numbers."""
    return find_duplicate_clusters(Extract.current(spark, source_dir)["guest"])
