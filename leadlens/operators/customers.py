"""Customers as the business knows them: all leads of one person together.

A person is one identity cluster. All figures are grouped minimums, maximums and
counts, which every task reduces before the shuffle, so a person with very many
leads is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import columns as X
from leadlens.operators.identity import email_key, phone_key


def leads_by_person(clean: DataFrame, clusters: DataFrame) -> DataFrame:
    """The clean leads with the cluster_id of their person."""
    return clean.join(clusters.select("lead_id", "cluster_id"), "lead_id")


def first_touch_sales(leads: DataFrame) -> DataFrame:
    """Persons by the source of their first lead and of the first lead that was won.

    Leads are ordered by first contact, unknown ones last, then by id. `leads`
    carry cluster_id and source_label.
    """
    order = F.struct(F.col("first_contact_at").isNull(), "first_contact_at", "lead_id", "source_label")
    persons = leads.groupBy("cluster_id").agg(
        F.min(order)["source_label"].alias("first_source"),
        F.min(F.when(F.col("odoo_won"), order))["source_label"].alias("won_source"),
        F.count("*").alias("leads"),
        F.max(X.is_true("was_handed_off")).alias("handed_off"),
    )
    return persons.groupBy("first_source", "won_source").agg(
        F.count("*").alias("persons"), F.sum("leads").alias("leads"), F.count_if("handed_off").alias("handed_off")
    )


def _latest(value: Column) -> Column:
    """The value of the person's latest lead that has one; nulls are the least in a struct, so leads without a date come last."""
    return F.max(F.when(value.isNotNull(), F.struct("first_contact_at", "lead_id", value.alias("value"))))["value"]


def customer_master(leads: DataFrame) -> DataFrame:
    """One record per person, merged from all their leads. `leads` carry cluster_id."""
    is_open = X.is_active()
    closer = F.nullif(F.col("odoo_salesperson"), F.lit(""))
    return leads.groupBy(F.col("cluster_id").alias("customer_id")).agg(
        _latest(F.nullif(F.trim("customer_name"), F.lit(""))).alias("name"),
        _latest(phone_key()).alias("phone"),
        _latest(email_key()).alias("email"),
        F.min("first_contact_at").alias("first_contact_at"),
        F.max("last_activity_at").alias("last_activity_at"),
        F.count("*").alias("leads"),
        X.count_where(is_open).alias("open_leads"),
        X.count_where(F.col("was_handed_off")).alias("handed_off"),
        X.count_where(F.col("odoo_won")).alias("won"),
        F.count_distinct(F.when(is_open & F.col("was_handed_off"), closer)).alias("closers"),
    )
