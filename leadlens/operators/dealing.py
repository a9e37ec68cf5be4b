"""Deal waiting hand-offs out to the closers, always to the one with the least to do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import columns as X
from leadlens.functions.session import materialize
from leadlens.operators.details import new_leads_order, number_rows

#: Places that one row is turned into at once.
PLACES = 10_000


def places_dealt(loads: DataFrame, waiting: DataFrame) -> DataFrame:
    """Who gets the 1st, 2nd, ... lead: position, closer and load.

    Giving each lead to the least loaded closer fills all closers up to one level,
    like water. Every closer has a place at each load from their own up to that
    level, and the leads take the places by load, then by name. So the places are
    made for all closers at once and ranked in one distributed sort instead of
    dealing one lead after another.

    loads: closer, load. waiting: one row, the number of leads to deal.
    """
    by_load = Window.orderBy("load", "closer").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a closer
    filled = loads.select("load", F.count("*").over(by_load).alias("n"), F.sum("load").over(by_load).alias("sum"))
    # The closers that get any lead are those whose own load lies below the level.
    level = (
        filled.crossJoin(F.broadcast(waiting)).filter(F.col("n") * F.col("load") - F.col("sum") < F.col("waiting"))
        .agg(F.max(F.struct("n", F.ceil((F.col("waiting") + F.col("sum")) / F.col("n")).alias("level")))["level"].alias("level"))
    )
    room = loads.crossJoin(F.broadcast(level)).filter("load < level")
    blocks = room.select("closer", "level", F.explode(F.expr(f"sequence(load, level - 1, {PLACES}L)")).alias("from"))
    last = F.least(F.col("from") + PLACES, F.col("level")) - 1
    places = blocks.select("closer", F.explode(F.sequence("from", last)).alias("before"))
    ranked = number_rows(places, [F.col("before"), F.col("closer")])
    return ranked.select("position", "closer", (F.col("before") + 1).alias("load"))


def deal_unassigned_handoffs(clean: DataFrame) -> DataFrame:
    """Every open hand-off without a closer, in dealing order, with the closer who gets it and their load with it.

    The likeliest sales are dealt first, then the most recently active leads.
    Closers are those with an open hand-off of their own.
    """
    closer = F.nullif(F.col("odoo_salesperson"), F.lit(""))
    handed_off = materialize(
        clean.filter(X.is_active() & F.col("was_handed_off")).select("lead_id", "odoo_probability", "last_activity_at", closer.alias("closer"))
    )
    unassigned = handed_off.filter("closer is null").drop("closer")
    loads = handed_off.filter("closer is not null").groupBy("closer").agg(F.count("*").alias("load"))
    places = places_dealt(loads, unassigned.agg(F.count("*").alias("waiting")))
    dealt = number_rows(unassigned, new_leads_order()).select("position", "lead_id")
    return dealt.join(places, "position", "left").select("position", "lead_id", "closer", "load")
