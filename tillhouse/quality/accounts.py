"""Entity resolution for customers with multiple accounts, which deduplication by id cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import materialize_for_size_stats
from tillhouse.sources.scratch import materialize


def linked_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts connected by shared emails or phones, and return each with its group's lowest id and size.

    Emails match case-insensitively, and all-zero phone numbers are ignored as placeholders. Accounts that share a
    contact are linked only to the lowest id among them, which produces a star graph instead of all pairwise edges.
    """
    accounts = customers.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "lower(email) AS email",
        "IF(phone RLIKE '[1-9]', phone, NULL) AS phone",
    )
    accounts = materialize(accounts)
    contacts = accounts.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).dropna()
    by_contact = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("b"), F.count("*").alias("holders")
    )
    shared_contacts = materialize_for_size_stats(by_contact.filter("holders > 1"))
    edges = lookup(
        contacts,
        shared_contacts,
        ["kind", "contact"],
        spread_by="customer_id",
        how="inner",
    )

    members = connected_components(edges.selectExpr("customer_id AS a", "b"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    grouped = lookup(
        members, groups, ["component"], spread_by="node"
    ).withColumnRenamed("node", "customer_id")
    return accounts.join(grouped, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(lowest, customer_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
