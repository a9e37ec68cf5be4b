"""The seven-day lead flow graph per source.

Five levels: source, agent handling (ai / no_ai), outcome bucket (active /
abandoned / duplicate), channel of active leads (call / chat) and closer
assignment (assigned / unassigned). The 15 counts are one grouped aggregate;
nodes and edges are derived row by row from the counts with array functions,
so the graph needs no joins at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.operators.attribution import with_position
from leadlens.operators.calendar import period_bounds, restrict_to_days

FLOW_COUNTS = (
    "total", "ai", "no_ai",
    "ai_active", "ai_abandoned", "ai_duplicate",
    "no_ai_active", "no_ai_abandoned", "no_ai_duplicate",
    "call", "chat", "call_assigned", "call_unassigned", "chat_assigned", "chat_unassigned",
)


def flow_count_columns() -> dict[str, Column]:
    ai = X.is_true("ai_handled")
    bucket = X.flow_bucket()
    active = X.is_active()
    calls = X.zero_if_null("outbound_call_count")
    call, chat = active & (calls > 0), active & (calls == 0)
    handed = F.col("was_handed_off")
    cols = {"total": F.count("*"), "ai": X.count_where(ai), "no_ai": X.count_where(~ai)}
    for prefix, who in (("ai", ai), ("no_ai", ~ai)):
        for b in ("active", "abandoned", "duplicate"):
            cols[f"{prefix}_{b}"] = X.count_where(who & (bucket == F.lit(b)))
    cols["call"] = X.count_where(call)
    cols["chat"] = X.count_where(chat)
    # A null hand-off flag is in neither assigned nor unassigned.
    cols["call_assigned"] = X.count_where(call & (handed == F.lit(True)))
    cols["call_unassigned"] = X.count_where(call & (handed == F.lit(False)))
    cols["chat_assigned"] = X.count_where(chat & (handed == F.lit(True)))
    cols["chat_unassigned"] = X.count_where(chat & (handed == F.lit(False)))
    return cols


def flow_counts(leads: DataFrame, as_of: dt.date, days: int = C.FLOW_DAYS, tz: str = C.REPORT_ZONE) -> DataFrame:
    """The 15 counts per source label over local days as_of - (days - 1) onward."""
    lo = period_bounds(as_of, flow_days=days)["trailing_7"].lo
    agg = (
        restrict_to_days(leads, lo, None, tz)
        .groupBy(F.col("source_label").alias("source"))
        .agg(*[v.alias(k) for k, v in flow_count_columns().items()])
    )
    ranked = with_position(agg, F.col("total").desc(), F.col("source").asc())
    return ranked.select("position", "source", *FLOW_COUNTS).orderBy("position")


def flow_counts_daily(leads: DataFrame) -> DataFrame:
    """The 15 counts per (local day, source label) over the whole history."""
    return (
        leads.filter(F.col("day").isNotNull())
        .groupBy("day", F.col("source_label").alias("source"))
        .agg(*[v.alias(k) for k, v in flow_count_columns().items()])
    )


def flow_totals(flow: DataFrame) -> DataFrame:
    """Called and assigned active leads summed over sources; zeros with no rows."""
    return flow.agg(
        F.coalesce(F.sum("call"), F.lit(0)).cast("bigint").alias("called"),
        (F.coalesce(F.sum("call_assigned"), F.lit(0)) + F.coalesce(F.sum("chat_assigned"), F.lit(0)))
        .cast("bigint")
        .alias("assigned"),
    )


def _c(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def node_values() -> list[tuple[str, Column]]:
    """The ten candidate nodes in display order with their values."""
    return [
        ("source", _c("total")),
        ("ai", _c("ai")),
        ("no_ai", _c("no_ai")),
        ("active", _c("ai_active") + _c("no_ai_active")),
        ("abandoned", _c("ai_abandoned") + _c("no_ai_abandoned")),
        ("duplicate", _c("ai_duplicate") + _c("no_ai_duplicate")),
        ("call", _c("call")),
        ("chat", _c("chat")),
        ("assigned", _c("call_assigned") + _c("chat_assigned")),
        ("unassigned", _c("call_unassigned") + _c("chat_unassigned")),
    ]


EDGES = (
    ("source", "ai", "ai"), ("source", "no_ai", "no_ai"),
    ("ai", "active", "ai_active"), ("ai", "abandoned", "ai_abandoned"), ("ai", "duplicate", "ai_duplicate"),
    ("no_ai", "active", "no_ai_active"), ("no_ai", "abandoned", "no_ai_abandoned"),
    ("no_ai", "duplicate", "no_ai_duplicate"),
    ("active", "call", "call"), ("active", "chat", "chat"),
    ("call", "assigned", "call_assigned"), ("call", "unassigned", "call_unassigned"),
    ("chat", "assigned", "chat_assigned"), ("chat", "unassigned", "chat_unassigned"),
)


def _surviving_nodes() -> Column:
    """Array of (node, leads) for non-empty nodes, in display order."""
    nodes = F.array(*[F.struct(F.lit(n).alias("node"), v.alias("leads")) for n, v in node_values()])
    return F.filter(nodes, lambda s: s["leads"] > 0)


def flow_nodes(flow: DataFrame) -> DataFrame:
    """Non-empty nodes of each source's graph, numbered from 0 in fixed order."""
    return flow.select(
        "source", F.posexplode(_surviving_nodes()).alias("node_index", "n")
    ).select("source", F.col("node_index").cast("int"), F.col("n.node").alias("node"), F.col("n.leads").alias("leads"))


def flow_edges(flow: DataFrame) -> DataFrame:
    """Edges with positive weight between surviving nodes of the same source."""
    names = F.transform(_surviving_nodes(), lambda s: s["node"])
    edges = F.array(*[
        F.struct(F.lit(a).alias("from_node"), F.lit(b).alias("to_node"), _c(w).alias("leads"))
        for a, b, w in EDGES
    ])
    with_nodes = flow.select("source", names.alias("names"), F.inline(edges))

    def index(c: str) -> Column:
        return (F.array_position("names", F.col(c)) - 1).cast("int")

    return with_nodes.filter(
        (F.col("leads") > 0)
        & F.array_contains("names", F.col("from_node"))
        & F.array_contains("names", F.col("to_node"))
    ).select(
        "source", "from_node", "to_node",
        index("from_node").alias("from_index"), index("to_node").alias("to_index"), "leads",
    )
