"""What the report page derives from a published document, for every archived day.

The page computes period deltas, funnel shares, the paid source's share, the
findings numbers, flow-graph nodes and edges and list coverage from the
document alone. Here the same metrics run over the archive: the chosen
document of each report day is parsed once, per-day pieces are built with
the same operators as the live report, and the pieces are regrouped by
report day (bounded lists: ten deltas, six shares, a few flow sources).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.operators.flow import flow_edges, flow_nodes
from leadlens.operators.metrics import FUNNEL_SHARE_ORDER, unpivot_deltas
from leadlens.functions import columns as X
from leadlens.plans.report import SANKEY_KEYS
from leadlens.sources.reports import SOURCE_ROW_TYPE, document_measures, get, latest_documents, list_length
from leadlens.sources.runs import newest_run

SANKEY_ROW_TYPE = "struct<fuente:string," + ",".join(f"{v}:bigint" for v in SANKEY_KEYS.values()) + ">"

FUNNEL_KEYS = {"leads": "leads", "active": "activos", "abandoned": "abandono", "duplicate": "duplicado",
               "handed_off": "ventas", "won": "ganados"}


def _collect(df: DataFrame, order: str, fields: list[str], name: str) -> DataFrame:
    items = F.sort_array(F.collect_list(F.struct(F.col(order).alias("k"), F.struct(*fields).alias("r"))))
    return df.groupBy("report_date").agg(F.transform(items, lambda s: s["r"]).alias(name))


def _flow_rows(docs: DataFrame) -> DataFrame:
    rows = F.try_variant_get(F.col("v"), "$.sankey", f"array<{SANKEY_ROW_TYPE}>")
    exploded = docs.select("report_date", F.explode(rows).alias("r"))
    return exploded.select(
        "report_date", F.col("r.fuente").alias("source"),
        *[F.col(f"r.{theirs}").alias(ours) for ours, theirs in SANKEY_KEYS.items()],
    )


def report_page_metrics(snapshots: DataFrame, paid_source: str = C.PAID_SOURCE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """One row per archived report day with everything the page derives."""
    docs = latest_documents(snapshots, tz)
    v = F.col("v")

    deltas = _collect(
        unpivot_deltas(document_measures(docs), keep=("report_date",)).withColumn(
            "order", F.concat(F.col("comparison"), F.lit(":"), F.col("metric"))
        ),
        "order", ["comparison", "metric", "current", "previous", "pct_change", "direction", "sentiment"], "deltas",
    )

    funnel_total = get(v, "$.funnel.leads")
    shares = F.array(*[
        F.struct(
            F.lit(i + 1).cast("bigint").alias("position"), F.lit(stage).alias("stage"),
            F.coalesce(get(v, f"$.funnel.{FUNNEL_KEYS[stage]}"), F.lit(0)).alias("leads"),
            F.coalesce(
                X.rounded_pct(F.coalesce(get(v, f"$.funnel.{FUNNEL_KEYS[stage]}"), F.lit(0)), funnel_total), F.lit(0)
            ).alias("pct"),
        )
        for i, stage in enumerate(FUNNEL_SHARE_ORDER)
    ])

    sources = F.coalesce(F.try_variant_get(v, "$.fuentes", f"array<{SOURCE_ROW_TYPE}>"), F.array())
    all_total = F.aggregate(sources, F.lit(0).cast("bigint"), lambda acc, r: acc + F.coalesce(r["total"], F.lit(0)))
    paid_total = F.aggregate(
        F.filter(sources, lambda r: r["fuente"] == F.lit(paid_source)),
        F.lit(0).cast("bigint"), lambda acc, r: acc + F.coalesce(r["total"], F.lit(0)),
    )
    denominator = F.when(all_total == 0, F.lit(1)).otherwise(all_total)

    flow = _flow_rows(docs)
    totals = flow.groupBy("report_date").agg(
        F.sum("call").cast("bigint").alias("called_7d"),
        (F.sum("call_assigned") + F.sum("chat_assigned")).cast("bigint").alias("assigned_7d"),
    )
    nodes = _collect(_nodes_by_day(flow), "order", ["source", "node_index", "node", "leads"], "flow_nodes")
    edges = _collect(_edges_by_day(flow), "order",
                     ["source", "from_node", "to_node", "from_index", "to_index", "leads"], "flow_edges")

    funnel_leads = F.coalesce(get(v, "$.funnel.leads"), F.lit(0))
    base = docs.select(
        "report_date", "snapshot_id",
        shares.alias("funnel_shares"),
        F.coalesce(X.rounded_pct(paid_total, denominator), F.lit(0)).alias("paid_share"),
        F.coalesce(get(v, "$.funnel.activos"), F.lit(0)).alias("active_all_time"),
        F.coalesce(X.rounded_pct(F.coalesce(get(v, "$.funnel.abandono"), F.lit(0)), funnel_leads), F.lit(0)).alias("abandonment_pct"),
        F.coalesce(get(v, "$.hot.p50"), F.lit(0)).alias("hot_50"),
        F.coalesce(get(v, "$.hot.p70"), F.lit(0)).alias("hot_70"),
        F.coalesce(get(v, "$.meta.cpl", "decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("cost_per_lead"),
        F.coalesce(get(v, "$.funnel.ganados"), F.lit(0)).alias("won"),
        list_length(v, "$.detalle_nuevos").alias("new_shown"),
        list_length(v, "$.detalle_ventas").alias("handoffs_shown"),
        F.coalesce(get(v, "$.funnel.ventas"), F.lit(0)).alias("handoffs_total"),
    )
    out = (
        base.join(deltas, "report_date", "left")
        .join(totals, "report_date", "left")
        .join(nodes, "report_date", "left")
        .join(edges, "report_date", "left")
    )
    empty = F.array()
    return out.select(
        "report_date", "snapshot_id", "deltas", "funnel_shares", "paid_share", "active_all_time",
        F.coalesce("called_7d", F.lit(0)).alias("called_7d"), F.coalesce("assigned_7d", F.lit(0)).alias("assigned_7d"),
        "abandonment_pct", "hot_50", "hot_70", "cost_per_lead", "won",
        F.coalesce("flow_nodes", empty).alias("flow_nodes"), F.coalesce("flow_edges", empty).alias("flow_edges"),
        "new_shown", "handoffs_shown", "handoffs_total",
    )


def _order(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _nodes_by_day(flow: DataFrame) -> DataFrame:
    # The graph operators keep only `source`, so the day travels inside it.
    keyed = flow.withColumn("source", F.struct(F.col("report_date").alias("d"), F.col("source").alias("s")))
    nodes = flow_nodes(keyed)
    return nodes.select(
        F.col("source.d").alias("report_date"), F.col("source.s").alias("source"), "node_index", "node", "leads",
    ).withColumn("order", _order("source", "node_index"))


def _edges_by_day(flow: DataFrame) -> DataFrame:
    keyed = flow.withColumn("source", F.struct(F.col("report_date").alias("d"), F.col("source").alias("s")))
    edges = flow_edges(keyed)
    return edges.select(
        F.col("source.d").alias("report_date"), F.col("source.s").alias("source"),
        "from_node", "to_node", "from_index", "to_index", "leads",
    ).withColumn("order", _order("source", "from_index", "to_index"))


def published_page_metrics(spark: SparkSession, path: str, tz: str = C.REPORT_ZONE) -> DataFrame:
    """Page metrics of the report last published below `path` (JSON Lines, one document per line).

    The published lines are read as report bodies, so the page's numbers come
    from exactly what was published, through the same operators as the archive.
    """
    lines = spark.read.text(newest_run(spark, path))
    as_snapshots = lines.select(
        F.xxhash64("value").alias("snapshot_id"),
        F.current_timestamp().alias("committed_at"),
        F.lit(path).alias("path"),
        F.col("value").alias("body"),
    )
    return report_page_metrics(as_snapshots, tz=tz)
