"""Report documents for every day of a past range, in one distributed plan.

Running the daily job once per day would scan the history once per day. Here
the leads are reduced to per-day (and per-day-and-source) aggregates once,
and each aggregate row is then *spread* to the reporting days it feeds: a
day feeds its own month's month-to-date figures, the next month's
previous-month figures, the next 21 days' trends and the next 7 days' flow
graphs. All-time figures as of a day add a per-month prefix (months before
the reporting month) to the days of the reporting month so far. Every step
is an explode, a grouped sum or a per-group top-k; sizes are bounded by days,
months and sources, never by pairs of leads.

A backfilled day D sees the leads whose first contact is on or before D
(plus leads without a first contact, which every all-time figure counts);
their current state stands in for the state they had on D, since the table
holds current state only. The hand-off list of D is the k most recently
active handed-off leads among those.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens import config as C
from leadlens.functions import columns as X
from leadlens.functions.session import materialize
from leadlens.operators.details import detail_columns, new_leads_order, number_rows
from leadlens.operators.flow import FLOW_COUNTS, flow_count_columns
from leadlens.operators.funnel import hot_columns
from leadlens.operators.kpis import DAY_MEASURES, measure_columns, reporting_days
from leadlens.operators.spend import campaign_daily_spend
from leadlens.plans.report import REPORT_KEYS, SANKEY_KEYS, packed_list


def spread(df: DataFrame, lo: Column, hi: Column, start: dt.date, end: dt.date, name: str = "as_of") -> DataFrame:
    """Repeat each row for every day in [lo, hi] within [start, end]."""
    first = F.greatest(lo, F.lit(start))
    last = F.least(hi, F.lit(end))
    return df.filter(first <= last).withColumn(name, F.explode(F.sequence(first, last)))


def spread_months(df: DataFrame, lo: Column, hi: Column, name: str = "m") -> DataFrame:
    """Repeat each row for every first-of-month in [lo, hi]."""
    return df.filter(lo <= hi).withColumn(name, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))))


def _sum(cols: list[str]) -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in cols]


def as_of_totals(daily: DataFrame, keys: list[str], measures: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Sums of `measures` over rows with day <= as_of (and null days), per key and as_of.

    Rows of months before the reporting month arrive through a per-month
    prefix; rows of the reporting month itself through a spread to the rest
    of their month.
    """
    first_month, last_month = start.replace(day=1), end.replace(day=1)
    known = daily.filter(F.col("day").isNotNull())
    monthly = known.groupBy(*keys, X.local_month("day").alias("month")).agg(*_sum(measures))
    later = spread_months(monthly, F.greatest(F.add_months("month", 1), F.lit(first_month)), F.lit(last_month))
    prefix = later.groupBy(*keys, "m").agg(*_sum(measures))
    prefix_days = spread(prefix, F.col("m"), F.last_day("m"), start, end).select(*keys, "as_of", *measures)
    within = spread(known, F.col("day"), F.last_day("day"), start, end).select(*keys, "as_of", *measures)
    undated = daily.filter(F.col("day").isNull())
    undated_days = spread(undated, F.lit(start), F.lit(end), start, end).select(*keys, "as_of", *measures)
    return prefix_days.unionByName(within).unionByName(undated_days).groupBy(*keys, "as_of").agg(*_sum(measures))


def month_so_far(daily: DataFrame, keys: list[str], measures: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Sums over the reporting month's days up to as_of, per key and as_of."""
    known = daily.filter(F.col("day").isNotNull())
    within = spread(known, F.col("day"), F.last_day("day"), start, end)
    return within.groupBy(*keys, "as_of").agg(*_sum(measures))


def daily_cube(leads: DataFrame) -> DataFrame:
    """Every backfill measure per (source label, local day); null day included."""
    measures = {
        **measure_columns(F.lit(True), DAY_MEASURES),
        "duplicate": X.count_where(X.is_duplicate()),
        "won": X.count_where(F.col("odoo_won")),
        **hot_columns(),
        **{k: v for k, v in flow_count_columns().items() if k != "total"},
    }
    return leads.groupBy(F.col("source_label").alias("source"), "day").agg(*[v.alias(k) for k, v in measures.items()])


def headline_sections(cube: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """hoy, ayer, mtd, pm_full and pm_mtd_leads for every as_of."""
    daily = cube.filter(F.col("day").isNotNull()).groupBy("day").agg(*_sum(list(DAY_MEASURES)))
    # A day feeds reporting days up to the end of the following month.
    fed = spread(daily, F.col("day"), F.last_day(F.add_months(X.local_month("day"), 1)), start, end)
    d, t = F.col("day"), F.col("as_of")
    this_month = X.local_month("day") == X.local_month("as_of")
    prev_month = X.local_month("day") == F.add_months(X.local_month("as_of"), -1)

    def total(cond: Column, m: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).cast("bigint")

    conds = {"today": d == t, "yesterday": d == F.date_sub(t, 1), "mtd": this_month & (d <= t), "prev_month": prev_month}
    aggs = [total(conds[p], m).alias(f"{p}_{m}") for p in ("today", "yesterday") for m in DAY_MEASURES]
    aggs += [total(conds[p], m).alias(f"{p}_{m}") for p in ("mtd", "prev_month") for m in ("leads", "handed_off", "calls", "chats")]
    aggs.append(total(prev_month & (d <= F.add_months(t, -1)), "leads").alias("same_span"))
    per_day = fed.groupBy("as_of").agg(*aggs)
    days = reporting_days(cube.sparkSession, start, end)
    full = days.join(per_day, "as_of", "left").fillna(0)

    day_keys = {"leads": "leads", "activos": "active", "ventas": "handed_off",
                "llamadas": "calls", "chats": "chats", "abandono": "abandoned"}
    month_keys = {"leads": "leads", "ventas": "handed_off", "llamadas": "calls", "chats": "chats"}

    def block(prefix: str, names: dict[str, str]) -> Column:
        return F.struct(*[F.col(f"{prefix}_{ours}").alias(theirs) for theirs, ours in names.items()])

    return full.select(
        "as_of",
        F.date_format("as_of", "dd/MM/yyyy").alias("today_lbl"),
        F.date_format("as_of", "MM/yyyy").alias("mes_act"),
        F.date_format(F.add_months(X.local_month("as_of"), -1), "MM/yyyy").alias("mes_ant"),
        block("today", day_keys).alias("hoy"), block("yesterday", day_keys).alias("ayer"),
        block("mtd", month_keys).alias("mtd"), block("prev_month", month_keys).alias("pm_full"),
        F.col("same_span").alias("pm_mtd_leads"),
        F.concat(
            F.date_format(F.date_sub("as_of", C.FLOW_DAYS - 1), "dd/MM"), F.lit(" – "),
            F.date_format("as_of", "dd/MM"), F.lit(f" (últimos {C.FLOW_DAYS} días)"),
        ).alias("sankey_periodo"),
    )


FUNNEL_MEASURES = ["leads", "active", "abandoned", "duplicate", "handed_off", "won", "hot_50", "hot_70"]


def funnel_sections(cube: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    daily = cube.groupBy("day").agg(*_sum(FUNNEL_MEASURES))
    totals = as_of_totals(daily, [], FUNNEL_MEASURES, start, end)
    return totals.select(
        "as_of",
        F.struct(
            F.col("leads"), F.col("active").alias("activos"), F.col("abandoned").alias("abandono"),
            F.col("duplicate").alias("duplicado"), F.col("handed_off").alias("ventas"), F.col("won").alias("ganados"),
        ).alias("funnel"),
        F.struct(F.col("hot_50").alias("p50"), F.col("hot_70").alias("p70")).alias("hot"),
    )


def _sorted_per_day(df: DataFrame, key: Column, fields: dict[str, Column], name: str, group: str = "as_of") -> DataFrame:
    items = F.sort_array(F.collect_list(F.struct(key.alias("k"), F.struct(*[v.alias(n) for n, v in fields.items()]).alias("r"))))
    return df.groupBy(group).agg(F.transform(items, lambda s: s["r"]).alias(name))


def source_sections(cube: DataFrame, start: dt.date, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """(fuentes list per as_of, all-time totals per source and as_of)."""
    per_day = cube.select(
        "source", "day", F.col("leads").alias("total"), F.col("leads").alias("month_leads"),
        F.col("active").alias("month_active"), F.col("handed_off").alias("month_handed_off"),
    )
    totals = as_of_totals(per_day, ["source"], ["total"], start, end)
    month = month_so_far(per_day, ["source"], ["month_leads", "month_active", "month_handed_off"], start, end)
    zeros = {c: F.lit(0).cast("bigint") for c in ("total", "month_leads", "month_active", "month_handed_off")}
    both = (
        totals.select("source", "as_of", *[F.col("total") if c == "total" else v.alias(c) for c, v in zeros.items()])
        .unionByName(month.select("source", "as_of", zeros["total"].alias("total"), "month_leads", "month_active", "month_handed_off"))
        .groupBy("source", "as_of").agg(*_sum(list(zeros)))
    )
    w = Window.partitionBy("as_of").orderBy(F.col("total").desc(), F.col("source").asc())
    ranked = both.withColumn("position", F.row_number().over(w))
    fuentes = _sorted_per_day(ranked, F.col("position"), {
        "fuente": F.col("source"), "mtd": F.col("month_leads"), "act": F.col("month_active"),
        "ventas": F.col("month_handed_off"), "total": F.col("total"),
    }, "fuentes")
    return fuentes, totals


def trend_sections(cube: DataFrame, start: dt.date, end: dt.date, days: int = C.TREND_DAYS) -> DataFrame:
    daily = cube.filter(F.col("day").isNotNull()).groupBy("day").agg(*_sum(["leads", "handed_off"]))
    fed = spread(daily, F.col("day"), F.date_add("day", days - 1), start, end)
    return _sorted_per_day(fed, F.col("day"), {
        "lbl": X.day_label(F.col("day")), "leads": F.col("leads"), "ventas": F.col("handed_off"),
    }, "daily")


def flow_sections(cube: DataFrame, start: dt.date, end: dt.date, days: int = C.FLOW_DAYS) -> DataFrame:
    per_day = cube.filter(F.col("day").isNotNull()).withColumn("total", F.col("leads"))
    fed = spread(per_day, F.col("day"), F.date_add("day", days - 1), start, end)
    per_source = fed.groupBy("as_of", "source").agg(*_sum(list(FLOW_COUNTS)))
    w = Window.partitionBy("as_of").orderBy(F.col("total").desc(), F.col("source").asc())
    ranked = per_source.withColumn("position", F.row_number().over(w))
    return _sorted_per_day(ranked, F.col("position"), {
        "fuente": F.col("source"), **{theirs: F.col(ours) for ours, theirs in SANKEY_KEYS.items()},
    }, "sankey")


def _detail_struct() -> dict[str, Column]:
    cols = detail_columns()
    return {"ref": cols["ref"], "fecha": cols["date_label"], "fuente": cols["source"], "etapa": cols["stage"],
            "estatus": cols["status"], "prob": cols["probability"], "cerrador": cols["closer"]}


def _handoff_key() -> Column:
    a = F.col("last_activity_at")
    return F.struct(a.isNull(), -F.unix_micros(a), F.col("lead_id"))


def new_lead_sections(leads: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each day's full new-leads list. All days are ranked in one distributed sort, so no day is one task's work."""
    days = leads.filter(F.col("day").between(F.lit(start), F.lit(end))).withColumn("as_of", F.col("day"))
    ranked = number_rows(days, [F.col("as_of"), *new_leads_order()])
    return packed_list(ranked, _detail_struct(), "detalle_nuevos", "as_of")


def _top(df: DataFrame, group: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy("key")
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def handoff_sections(leads: DataFrame, start: dt.date, end: dt.date, k: int = C.HANDOFF_LIST_SIZE) -> DataFrame:
    """The k most recently active handed-off leads known by each as_of.

    Per-day top-k lists feed per-month top-k lists; a reporting month's
    prefix is the top-k of all earlier months' lists, and each reporting
    day adds its own month's day lists up to that day. Every top-k is a
    per-group row_number filter, which Spark limits per task before the
    shuffle.
    """
    first_month, last_month = start.replace(day=1), end.replace(day=1)
    detail = _detail_struct()
    ho = leads.filter(F.col("was_handed_off")).select(
        "day", _handoff_key().alias("key"), F.struct(*[v.alias(n) for n, v in detail.items()]).alias("r")
    )
    day_top = _top(ho.filter(F.col("day").isNotNull()), "day", k)
    undated_top = ho.filter(F.col("day").isNull()).orderBy("key").limit(k)
    month_top = _top(day_top.withColumn("month", X.local_month("day")), "month", k)
    earlier = spread_months(month_top, F.greatest(F.add_months("month", 1), F.lit(first_month)), F.lit(last_month))
    undated_months = spread_months(undated_top, F.lit(first_month), F.lit(last_month))
    prefix = _top(earlier.select("m", "key", "r").unionByName(undated_months.select("m", "key", "r")), "m", k)
    prefix_days = spread(prefix, F.col("m"), F.last_day("m"), start, end).select("as_of", "key", "r")
    within = spread(day_top, F.col("day"), F.last_day("day"), start, end).select("as_of", "key", "r")
    chosen = _top(prefix_days.unionByName(within), "as_of", k)
    items = F.sort_array(F.collect_list(F.struct(F.col("key").alias("k"), F.col("r"))))
    return chosen.groupBy("as_of").agg(F.transform(items, lambda s: s["r"]).alias("detalle_ventas"))


def spend_sections(payloads: DataFrame, fallback: DataFrame, totals: DataFrame, start: dt.date, end: dt.date,
                   paid_source: str = C.PAID_SOURCE, tz: str = C.REPORT_ZONE) -> DataFrame:
    """meta per as_of: spend known by the end of that day, over its leads so far."""
    days = campaign_daily_spend(payloads, tz)
    nxt = F.lead("day").over(Window.partitionBy("campaign_id").orderBy("day"))
    valid_until = F.coalesce(F.date_sub(nxt, 1), F.lit(end))
    held = spread(days.withColumn("until", valid_until), F.col("day"), F.col("until"), start, end)
    live = held.filter(F.col("source") == F.lit(paid_source)).groupBy("as_of").agg(
        F.sum("lifetime").cast("decimal(18,2)").alias("live")
    )
    manual = spread(
        fallback.filter(F.col("source") == F.lit(paid_source)).select("spend", "updated"),
        F.lit(start), F.lit(end), start, end,
    )
    leads = totals.filter(F.col("source") == F.lit(paid_source)).select("as_of", F.col("total").alias("leads"))
    joined = (
        reporting_days(payloads.sparkSession, start, end)
        .join(live, "as_of", "left").join(manual, "as_of", "left").join(leads, "as_of", "left")
    )
    has_live = F.col("live").isNotNull()
    spend = F.when(has_live, F.col("live")).otherwise(F.col("spend")).cast("decimal(18,2)")
    n = F.coalesce(F.col("leads"), F.lit(0)).cast("bigint")
    meta = F.when(
        has_live | F.col("spend").isNotNull(),
        F.struct(
            spend.alias("spend"),
            F.date_format(F.when(has_live, F.col("as_of")).otherwise(F.col("updated")), "dd/MM/yyyy").alias("updated"),
            n.alias("leads"),
            F.coalesce(X.money(F.try_divide(spend, n)), F.lit(0).cast("decimal(18,2)")).alias("cpl"),
            has_live.alias("auto"),
        ),
    )
    return joined.select("as_of", meta.alias("meta"))


def backfill_documents(
    leads: DataFrame, payloads: DataFrame, fallback: DataFrame, start: dt.date, end: dt.date,
    cfg: C.ReportConfig = C.ReportConfig(), generated_at: dt.datetime | None = None,
) -> DataFrame:
    """One report document per day in [start, end], with an `as_of` column first."""
    now = (generated_at or dt.datetime.now(dt.timezone.utc)).astimezone(ZoneInfo(cfg.tz))
    known = leads.filter(F.col("day").isNull() | (F.col("day") <= F.lit(end)))
    # One pass over the history; the cube (sources x days) is materialized so
    # every section reads it instead of rescanning the leads.
    cube = materialize(daily_cube(known))
    fuentes, totals = source_sections(cube, start, end)
    sections = [
        headline_sections(cube, start, end),
        funnel_sections(cube, start, end),
        fuentes,
        trend_sections(cube, start, end, cfg.trend_days),
        flow_sections(cube, start, end, cfg.flow_days),
        new_lead_sections(known, start, end),
        handoff_sections(known, start, end, cfg.handoff_list_size),
        spend_sections(payloads, fallback, totals, start, end, cfg.paid_source, cfg.tz),
    ]
    merged = sections[0]
    for s in sections[1:]:
        merged = merged.unionByName(s, allowMissingColumns=True)
    doc = merged.groupBy("as_of").agg(*[
        F.first(c, ignorenulls=True).alias(c) for c in merged.columns if c != "as_of"
    ])
    empty_funnel = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in
                              ("leads", "activos", "abandono", "duplicado", "ventas", "ganados")])
    empty_hot = F.struct(F.lit(0).cast("bigint").alias("p50"), F.lit(0).cast("bigint").alias("p70"))
    filled = {
        "generado_en": F.lit(now.strftime("%d/%m/%Y %H:%M") + f" ({cfg.zone_label})"),
        "funnel": F.coalesce(F.col("funnel"), empty_funnel),
        "hot": F.coalesce(F.col("hot"), empty_hot),
    }
    for name in ("fuentes", "daily", "sankey", "detalle_nuevos", "detalle_ventas"):
        filled[name] = F.coalesce(F.col(name), F.array().cast(doc.schema[name].dataType))
    return doc.select("as_of", *[filled.get(k, F.col(k)).alias(k) for k in REPORT_KEYS])


def write_backfill_archive(documents: DataFrame, path: str) -> None:
    """Archive backfilled documents by day; rerunning a range replaces those days only.

    The archive is a Parquet table with the document's nested columns, one
    partition per day, so it can be queried and pruned by day; publish a
    single day's document as JSON with write_report.
    """
    (
        documents.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )

