"""Entity resolution: link the accounts that belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rillworks.operators.components import find_connected_components
from rillworks.operators.ordered import SlicedOrder, min_overall, sum_overall
from rillworks.plans.people.records import (
    PERSON_FIELDS,
    with_person_fields,
    with_sender,
)
from rillworks.sources.tables import PERSON_MESSAGES
from rillworks.storage import materialize

# Relay accounts forward records for many people and would merge them all into one group.
SHARED_RELAYS = ("gateway-main",)


def link_senders(
    records: DataFrame, relays: Sequence[str] = SHARED_RELAYS
) -> DataFrame:
    """Group senders transitively by shared identity, using the smallest sender as the group ID.

    An identity is a first name, last name and birth timestamp. Each of its senders is linked only
    to the smallest one, not pairwise, so an identity produces at most one edge per sender.
    """
    direct_records = with_person_fields(
        with_sender(records).filter(~col("sender").isin(*relays))
    )
    identities = materialize(
        direct_records.select("sender", *PERSON_FIELDS).distinct(), "identity-claims"
    )
    complete_identities = identities.dropna()
    edges = SlicedOrder(complete_identities, PERSON_FIELDS, ["sender"]).scan(
        complete_identities, first_sender=min_overall(col("sender"))
    )
    roots = find_connected_components(
        edges, "sender", "first_sender"
    ).withColumnRenamed("node", "sender")

    # A root never sorts after its sender, and senders without edges have no root.
    candidates = identities.select("sender", col("sender").alias("root")).unionByName(
        roots
    )
    members = candidates.groupBy("sender").agg(F.min("root").alias("group_sender"))
    linked_senders = roots.withColumnRenamed("root", "group_sender")
    group_order = SlicedOrder(linked_senders, ["group_sender"], ["sender"])
    return group_order.scan(members, group_size=sum_overall(lit(1)))


def person_linked_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that belong to the same person across name and account changes."""
    return link_senders(PERSON_MESSAGES.read(spark, data_dir))
