"""The daily lead report: every section for one reporting day as one document.

The history is scanned once for every aggregate section: a cube of all
measures per (source label, recent day) with older days folded into one
bucket per source (see report_cube). Headline KPIs, funnel, hot leads,
source table, trend, flow graph and the paid source's lead count are sums
over that small cube, and Spark reuses its shuffle across the sections. A
second pass takes the hand-off top-k, and the day's new leads are read
through pushed-down instant bounds, ranked and packed in parallel, and only
joined in the document. Sections are one-row frames merged without joins.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.functions.session import materialize
from leadlens.operators.attribution import with_position
from leadlens.operators.calendar import period_bounds
from leadlens.operators.details import new_leads_ranked, recent_handoffs
from leadlens.operators.flow import FLOW_COUNTS, flow_count_columns
from leadlens.operators.funnel import hot_columns
from leadlens.operators.kpis import DAY_MEASURES, measure_columns
from leadlens.operators.metrics import combine_rows
from leadlens.operators.spend import cost_per_lead_from_counts, resolve_spend

REPORT_KEYS = (
    "generado_en", "today_lbl", "mes_act", "mes_ant", "hoy", "ayer", "mtd", "pm_full",
    "pm_mtd_leads", "funnel", "fuentes", "daily", "sankey", "hot", "sankey_periodo",
    "detalle_nuevos", "detalle_ventas", "meta",
)

# Published key of each flow count.
SANKEY_KEYS = {
    "total": "total", "ai": "ai", "no_ai": "sin_ai",
    "ai_active": "ai_activo", "ai_abandoned": "ai_aband", "ai_duplicate": "ai_dup",
    "no_ai_active": "sinai_activo", "no_ai_abandoned": "sinai_aband", "no_ai_duplicate": "sinai_dup",
    "call": "call", "chat": "chat",
    "call_assigned": "call_cer", "call_unassigned": "call_sin",
    "chat_assigned": "chat_cer", "chat_unassigned": "chat_sin",
}


def report_cube(leads: DataFrame, as_of: dt.date) -> DataFrame:
    """Every measure of the report per (source label, recent day), in one pass.

    Days from the previous month's first day on keep their own bucket, which
    covers every period, trend and flow window of the report; older and
    undated leads fall into one null bucket per source, which still counts
    toward all-time totals. The result has a few hundred rows however large
    the history is, and every section below is derived from it.
    """
    recent_from = period_bounds(as_of)["prev_month"].lo
    bucket = F.when(F.col("day") >= F.lit(recent_from), F.col("day"))
    measures = {
        **measure_columns(F.lit(True), DAY_MEASURES),
        "duplicate": X.count_where(X.is_duplicate()),
        "won": X.count_where(F.col("odoo_won")),
        **hot_columns(),
        **{k: v for k, v in flow_count_columns().items() if k != "total"},
    }
    return leads.groupBy(F.col("source_label").alias("source"), bucket.alias("bucket")).agg(
        *[v.alias(k) for k, v in measures.items()]
    )


def sorted_list(df: DataFrame, key: str, fields: dict[str, Column], name: str) -> DataFrame:
    """One row holding df's rows as an array of structs ordered by `key`."""
    items = F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.struct(*[v.alias(n) for n, v in fields.items()]).alias("r"))))
    return df.agg(F.transform(items, lambda s: s["r"]).alias(name))


#: Rows of a ranked list that one task puts in order.
LIST_PART = 10_000


def packed_list(ranked: DataFrame, fields: dict[str, Column], name: str, *keys: str) -> DataFrame:
    """The rows of a ranked list as one array per key (or one in all), ordered by `position`.

    The rows were ranked in parallel; stretches of LIST_PART positions are now
    packed in parallel too, so the task that builds the array only joins
    packed stretches.
    """
    item = F.struct("position", F.struct(*[v.alias(n) for n, v in fields.items()]).alias("row"))
    part = F.floor(F.col("position") / LIST_PART).alias("part")
    parts = ranked.groupBy(*keys, part).agg(F.transform(F.sort_array(F.collect_list(item)), lambda s: s["row"]).alias("rows"))
    joined = F.sort_array(F.collect_list(F.struct("part", "rows")))
    return parts.groupBy(*keys).agg(F.flatten(F.transform(joined, lambda s: s["rows"])).alias(name))


def _detail_fields() -> dict[str, Column]:
    return {
        "ref": F.col("ref"), "fecha": F.col("date_label"), "fuente": F.col("source"),
        "etapa": F.col("stage"), "estatus": F.col("status"), "prob": F.col("probability"),
        "cerrador": F.col("closer"),
    }


def report_document(
    leads: DataFrame,
    payloads: DataFrame,
    fallback: DataFrame,
    cfg: C.ReportConfig = C.ReportConfig(),
    generated_at: dt.datetime | None = None,
    new_leads: DataFrame | None = None,
) -> DataFrame:
    """The 18-key report document for cfg.as_of, as one row.

    `leads` are prepared clean leads (with `day` and `source_label`).
    `new_leads` is the day's ranked list where it has already been stored.
    `generated_at` is the run's instant (default: now); it only fills the
    generated-at label.
    """
    as_of, tz = cfg.as_of, cfg.tz
    now = (generated_at or dt.datetime.now(dt.timezone.utc)).astimezone(ZoneInfo(tz))
    flow_from = period_bounds(as_of, flow_days=cfg.flow_days)["trailing_7"].lo

    p = period_bounds(as_of, cfg.trend_days, cfg.flow_days)
    # Materialized once (a few hundred rows) so every section reads the same
    # result; otherwise each section would prune the aggregate differently
    # and rescan the history.
    cube = materialize(report_cube(leads, as_of))
    bucket = F.col("bucket")

    def total(cond: Column, m: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).cast("bigint")

    day_keys = {"leads": "leads", "activos": "active", "ventas": "handed_off",
                "llamadas": "calls", "chats": "chats", "abandono": "abandoned"}
    month_keys = {"leads": "leads", "ventas": "handed_off", "llamadas": "calls", "chats": "chats"}

    def block(period: str, names: dict[str, str]) -> Column:
        return F.struct(*[total(p[period].contains(bucket), ours).alias(theirs) for theirs, ours in names.items()])

    labels = cube.agg(
        F.lit(as_of.strftime("%d/%m/%Y")).alias("today_lbl"),
        F.lit(as_of.strftime("%m/%Y")).alias("mes_act"),
        F.lit(p["prev_month"].lo.strftime("%m/%Y")).alias("mes_ant"),
        block("today", day_keys).alias("hoy"), block("yesterday", day_keys).alias("ayer"),
        block("mtd", month_keys).alias("mtd"), block("prev_month", month_keys).alias("pm_full"),
        total(p["prev_month_same_span"].contains(bucket), "leads").alias("pm_mtd_leads"),
    )

    everything = F.lit(True)
    funnel = cube.agg(
        F.struct(
            total(everything, "leads").alias("leads"), total(everything, "active").alias("activos"),
            total(everything, "abandoned").alias("abandono"), total(everything, "duplicate").alias("duplicado"),
            total(everything, "handed_off").alias("ventas"), total(everything, "won").alias("ganados"),
        ).alias("funnel"),
        F.struct(total(everything, "hot_50").alias("p50"), total(everything, "hot_70").alias("p70")).alias("hot"),
    )

    in_month = p["month_open"].contains(bucket)
    per_source = cube.groupBy("source").agg(
        total(in_month, "leads").alias("month_leads"),
        total(in_month, "active").alias("month_active"),
        total(in_month, "handed_off").alias("month_handed_off"),
        total(everything, "leads").alias("total"),
    )
    ranked_sources = with_position(per_source, F.col("total").desc(), F.col("source").asc())
    fuentes = sorted_list(ranked_sources, "position", {
        "fuente": F.col("source"), "mtd": F.col("month_leads"), "act": F.col("month_active"),
        "ventas": F.col("month_handed_off"), "total": F.col("total"),
    }, "fuentes")

    trend_days = cube.filter(p["trailing_21"].contains(bucket)).groupBy(bucket.alias("day")).agg(
        total(everything, "leads").alias("leads"), total(everything, "handed_off").alias("handed_off")
    )
    trend = sorted_list(trend_days, "day", {
        "lbl": X.day_label(F.col("day")), "leads": F.col("leads"), "ventas": F.col("handed_off"),
    }, "daily")

    flow = cube.filter(p["trailing_7"].contains(bucket)).groupBy("source").agg(
        total(everything, "leads").alias("total"),
        *[total(everything, k).alias(k) for k in FLOW_COUNTS if k != "total"],
    )
    ranked_flow = with_position(flow, F.col("total").desc(), F.col("source").asc())
    sankey = sorted_list(
        ranked_flow, "position",
        {"fuente": F.col("source"), **{v: F.col(k) for k, v in SANKEY_KEYS.items()}},
        "sankey",
    )
    nuevos = packed_list(new_leads or new_leads_ranked(leads, as_of, tz), _detail_fields(), "detalle_nuevos")
    ventas = sorted_list(recent_handoffs(leads, cfg.handoff_list_size), "position", _detail_fields(), "detalle_ventas")

    spend = resolve_spend(payloads, fallback, as_of, tz)
    # Lead counts per source come from the per-source totals above (stored
    # values and labels agree for every non-null source), so the history is
    # not scanned again for them.
    stored_counts = per_source.filter(F.col("source") != F.lit(C.NO_SOURCE_LABEL)).select(
        "source", F.col("total").alias("leads")
    )
    paid = cost_per_lead_from_counts(spend, stored_counts).filter(F.col("source") == F.lit(cfg.paid_source)).select(
        F.struct(
            F.col("spend"), F.date_format("updated", "dd/MM/yyyy").alias("updated"),
            F.col("leads"), F.col("cpl"), F.col("is_live").alias("auto"),
        ).alias("meta")
    )

    fixed = leads.sparkSession.range(1).select(
        F.lit(now.strftime("%d/%m/%Y %H:%M") + f" ({cfg.zone_label})").alias("generado_en"),
        F.lit(f"{flow_from:%d/%m} – {as_of:%d/%m} (últimos {cfg.flow_days} días)").alias("sankey_periodo"),
    )
    doc = combine_rows(fixed, labels, funnel, fuentes, trend, sankey, nuevos, ventas, paid)
    return doc.select(*REPORT_KEYS)


def flatten_document(report: DataFrame) -> DataFrame:
    """Scalar view of a report document (list sizes and headline numbers)."""
    return report.select(
        "today_lbl", "mes_act", "mes_ant",
        *[F.col(f"hoy.{k}").alias(f"hoy_{k}") for k in ("leads", "activos", "ventas", "llamadas", "chats", "abandono")],
        *[F.col(f"funnel.{k}").alias(f"funnel_{k}") for k in ("leads", "activos", "abandono", "duplicado", "ventas", "ganados")],
        F.size("fuentes").alias("n_fuentes"), F.size("daily").alias("n_daily"), F.size("sankey").alias("n_sankey"),
        F.size("detalle_nuevos").alias("n_nuevos"), F.size("detalle_ventas").alias("n_ventas"),
        F.col("meta.cpl").alias("meta_cpl"),
    )
