"""Recency / frequency / monetary metrics, scores and segments.

Every function accepts optional ``group_cols`` (for example a ``cutoff``
date) so that several independent segmentations run as one job: each group
has its own anchor date, buyer count and ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.segments import SEGMENT_PLAYBOOK, SEGMENT_RULES, SEGMENT_TIERS, segment_expr
from shopfloor.operators.ranking import add_fifths, metric_positions, wide_positions
from shopfloor.session import cut_lineage

MONEY = "decimal(28,2)"
METRICS = ["recency", "frequency", "monetary"]


def buyer_state(known: DataFrame) -> DataFrame:
    """Per buyer: last purchase date, sale rows and revenue (partial + final aggregate)."""
    return known.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(MONEY).alias("monetary"))


def buyer_state_at_cutoffs(known: DataFrame, cutoffs: list) -> DataFrame:
    """Buyer state as of each cut-off date, without re-reading sales per cut-off.

    Each sale is tagged with the first cut-off on or after its date and
    aggregated per (buyer, cut-off); running totals over a buyer's own tagged
    rows (a window per buyer, at most one row per cut-off) give the state at
    every cut-off where it changed, and each state row is copied to the
    following cut-offs until the buyer's next change.  Output: ``cutoff,
    customer_id, last_purchase, frequency, monetary`` for buyers with a sale
    on or before the cut-off.
    """
    ordered = sorted(cutoffs)
    options = F.array(*[F.lit(c) for c in ordered])
    index = None
    for i, c in enumerate(ordered, start=1):
        hit = F.col("sale_date") <= F.lit(c)
        index = F.when(hit, F.lit(i)) if index is None else index.when(hit, F.lit(i))
    tagged = known.select("customer_id", "sale_date", "total_amount", index.alias("_ci"))
    per = (tagged.where(F.col("_ci").isNotNull()).groupBy("customer_id", "_ci")
           .agg(F.count(F.lit(1)).alias("_f"), F.sum("total_amount").alias("_m"), F.max("sale_date").alias("_l")))
    w = Window.partitionBy("customer_id").orderBy("_ci")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per.select(
        "customer_id", "_ci", F.coalesce(F.lead("_ci").over(w), F.lit(len(ordered) + 1)).alias("_next"),
        F.sum("_f").over(running).alias("frequency"),
        F.sum("_m").over(running).cast(MONEY).alias("monetary"),
        F.max("_l").over(running).alias("last_purchase"))
    covered = F.slice(options, F.col("_ci"), F.col("_next") - F.col("_ci"))
    return cumulative.select(F.explode(covered).alias("cutoff"), "customer_id", "last_purchase",
                             "frequency", "monetary")


def rfm_metrics(state: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Recency = days from last purchase to (latest sale of the group + 1 day)."""
    group_cols = list(group_cols)
    anchor = state.groupBy(*group_cols).agg(F.date_add(F.max("last_purchase"), 1).alias("_anchor"))
    joined = (state.join(F.broadcast(anchor), group_cols, "inner") if group_cols
              else state.crossJoin(F.broadcast(anchor)))
    return joined.select(*group_cols, "customer_id",
                         F.datediff("_anchor", "last_purchase").cast("int").alias("recency"),
                         "frequency", "monetary")


def _clamp(c):
    return F.least(F.greatest(c, F.lit(1)), F.lit(5)).cast("int")


def _with_counts(metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    n = metrics.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (metrics.join(F.broadcast(n), group_cols, "inner") if group_cols
            else metrics.crossJoin(F.broadcast(n)))


def ranked_metrics(metrics: DataFrame, group_cols: list[str] = (), ties: bool = True,
                   materialised: bool = False) -> DataFrame:
    """Metrics with exact positions ``<m>_k``, tie ranks ``<m>_rank`` (when
    ``ties``) and the group's buyer count ``_n``.  The metrics are written
    once to the checkpoint folder unless ``materialised`` says they already are."""
    group_cols = list(group_cols)
    if not materialised:
        metrics = cut_lineage(metrics, "rfm_metrics")
    types = {m: metrics.schema[m].dataType for m in METRICS}
    pos = wide_positions(metric_positions(metrics, "customer_id", METRICS, group_cols, ties=ties),
                         "customer_id", METRICS, group_cols, values=types)
    return _with_counts(pos, group_cols)


def _score_groups(metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """Quintile scores in groups of five buyers or more, small scores in the others, whose windows hold at most four rows."""
    counted = _with_counts(metrics, group_cols)
    small = counted.where(F.col("_n") < 5)
    for m in METRICS:
        small = small.withColumn(f"{m}_rank", F.rank().over(Window.partitionBy(*group_cols).orderBy(m)))
    fifths = add_fifths(counted.where(F.col("_n") >= 5), "customer_id", METRICS, group_cols, "_n")
    scores = {"r_score": 6 - F.col("recency_fifth"), "f_score": F.col("frequency_fifth"), "m_score": F.col("monetary_fifth")}
    return score(small, "small", group_cols).unionByName(fifths.select(
        *group_cols, "customer_id", *METRICS, *[c.cast("int").alias(k) for k, c in scores.items()]))


def quintile_scores(ranked: DataFrame) -> dict:
    """b = max(1, ceil(5 (k - 1) / (n - 1))) in integer arithmetic; R = 6 - b."""
    n = F.col("_n")

    def b(metric):
        k = F.col(f"{metric}_k")
        return F.greatest(F.lit(1), F.floor((5 * (k - 1) + n - 2) / F.greatest(n - 1, F.lit(1))))

    return {"r_score": (6 - b("recency")).cast("int"), "f_score": b("frequency").cast("int"),
            "m_score": b("monetary").cast("int")}


def small_scores(ranked: DataFrame) -> dict:
    """p = (min rank - 1) / max(1, n - 1); R = clamp(floor(6 - 4p)), F, M = clamp(floor(1 + 4p))."""
    n = F.col("_n")

    def p(metric):
        return (F.col(f"{metric}_rank") - 1).cast("double") / F.greatest(n - 1, F.lit(1)).cast("double")

    return {"r_score": _clamp(F.floor(6 - 4 * p("recency"))),
            "f_score": _clamp(F.floor(1 + 4 * p("frequency"))),
            "m_score": _clamp(F.floor(1 + 4 * p("monetary")))}


def percentile_scores(ranked: DataFrame) -> dict:
    """p = min rank / n; R = clamp(floor(6 - 5p)), F, M = clamp(floor(1 + 4p))."""
    n = F.col("_n").cast("double")

    def p(metric):
        return F.col(f"{metric}_rank").cast("double") / n

    return {"r_score": _clamp(F.floor(6 - 5 * p("recency"))),
            "f_score": _clamp(F.floor(1 + 4 * p("frequency"))),
            "m_score": _clamp(F.floor(1 + 4 * p("monetary")))}


def score(ranked: DataFrame, rule: str = "auto", group_cols: list[str] = ()) -> DataFrame:
    """Scores by ``rule``: ``quintile``, ``small``, ``percentile`` or ``auto``
    (quintile from five buyers per group, else small)."""
    if rule == "auto":
        q, s = quintile_scores(ranked), small_scores(ranked)
        cols = {k: F.when(F.col("_n") < 5, s[k]).otherwise(q[k]) for k in q}
    else:
        cols = {"quintile": quintile_scores, "small": small_scores,
                "percentile": percentile_scores}[rule](ranked)
    return ranked.select(*group_cols, "customer_id", "recency", "frequency", "monetary",
                         *[c.alias(k) for k, c in cols.items()])


def assign_segments(scored: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """Add ``rfm_score`` (digits R, F, M) and the first matching ``segment``."""
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                    F.col("m_score").cast("string"))
    return scored.withColumn("rfm_score", code).withColumn(
        "segment", segment_expr(F.col("r_score"), F.col("f_score"), F.col("m_score"), rules))


def segment_buyers(metrics: DataFrame, group_cols: list[str] = (), rule: str = "auto") -> DataFrame:
    """Scored and segmented buyers, by id."""
    group_cols = list(group_cols)
    metrics = cut_lineage(metrics, "rfm_metrics")
    if rule == "auto" and not group_cols:
        rule = "quintile" if metrics.count() >= 5 else "small"
    if rule == "auto":
        return assign_segments(_score_groups(metrics, group_cols))
    ranked = ranked_metrics(metrics, group_cols, ties=rule != "quintile", materialised=True)
    return assign_segments(score(ranked, rule, group_cols))


def segment_customers(metrics: DataFrame, customers: DataFrame, group_cols: list[str] = (),
                      rule: str = "auto") -> DataFrame:
    """:func:`segment_buyers` with name, email, age and gender attached."""
    scored = segment_buyers(metrics, group_cols, rule)
    people = customers.select("customer_id", "name", "email", "age", "gender")
    return (scored.join(people, "customer_id", "left")
            .select(*group_cols, "customer_id", "name", "email", "age", "gender", "recency",
                    "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score", "segment"))


def segment_stats(segmented: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Per segment: count, rounded averages, revenue and share of buyers."""
    group_cols = list(group_cols)
    stats = segmented.groupBy(*group_cols, "segment").agg(
        F.count(F.lit(1)).alias("count"),
        F.bround(F.avg("recency"), 2).alias("avg_recency"),
        F.bround(F.avg("frequency"), 2).alias("avg_frequency"),
        F.bround(F.avg(F.col("monetary").cast("double")), 2).alias("avg_monetary"),
        F.bround(F.sum("monetary").cast("double"), 2).alias("total_revenue"),
        F.bround(F.avg("age"), 2).alias("avg_age"))
    buyers = segmented.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_buyers"))
    joined = (stats.join(F.broadcast(buyers), group_cols, "inner") if group_cols
              else stats.crossJoin(F.broadcast(buyers)))
    return joined.withColumn("percentage", F.bround(F.col("count") / F.col("_buyers") * 100.0, 1)).drop("_buyers")


def portfolio_overview(segmented: DataFrame, stats: DataFrame) -> DataFrame:
    """One row: buyers, mean customer value, total revenue and the top segment."""
    totals = segmented.agg(F.count(F.lit(1)).alias("buyers"),
                           F.avg(F.col("monetary").cast("double")).alias("avg_customer_value"),
                           F.sum("monetary").cast(MONEY).alias("total_revenue"))
    top = stats.agg(F.min_by(F.struct("segment", "total_revenue"),
                             F.struct(-F.col("total_revenue"), F.col("segment"))).alias("_t"))
    return totals.crossJoin(F.broadcast(top)).select(
        "buyers", "avg_customer_value", "total_revenue",
        F.col("_t.segment").alias("top_segment"), F.col("_t.total_revenue").alias("top_segment_revenue"))


def top_customers_per_segment(segmented: DataFrame, k: int = 3) -> DataFrame:
    """Highest spenders per segment, ties to the lower id (per-partition top-k first)."""
    w = Window.partitionBy("segment").orderBy(F.desc("monetary"), "customer_id")
    return (segmented.select("segment", "customer_id", "name", "monetary",
                             F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("segment", "rank", "customer_id", "name", "monetary"))


def _lookup(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def segment_playbook(segmented: DataFrame) -> DataFrame:
    """Customer count per segment present, with strategy, three actions and a message."""
    spark = segmented.sparkSession
    book = _lookup(spark, SEGMENT_PLAYBOOK,
                   "segment string, strategy string, actions array<string>, message string")
    counts = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))
    return counts.join(F.broadcast(book), "segment", "inner").select(
        "segment", "customer_count", "strategy", "actions", "message")


def segment_priority(stats: DataFrame) -> DataFrame:
    """Priority tier and order within the tier for each segment present."""
    tiers = _lookup(stats.sparkSession, SEGMENT_TIERS, "segment string, tier string, tier_order int")
    return stats.select("segment").join(F.broadcast(tiers), "segment", "inner")


def _money_text(c):
    return F.concat(F.lit("$"), F.format_number(F.bround(c, 2), 2))


def format_segment_stats(stats: DataFrame) -> DataFrame:
    """Report text: ``$1,234.50``, ``4.5 days``, ``2.5 purchases``, ``25.0%``."""
    return stats.select(
        "segment",
        _money_text(F.col("avg_monetary")).alias("avg_monetary"),
        _money_text(F.col("total_revenue")).alias("total_revenue"),
        F.concat(F.format_string("%.1f", F.bround("avg_recency", 1)), F.lit(" days")).alias("avg_recency"),
        F.concat(F.format_string("%.1f", F.bround("avg_frequency", 1)),
                 F.lit(" purchases")).alias("avg_frequency"),
        F.concat(F.format_string("%.1f", F.bround("percentage", 1)), F.lit("%")).alias("percentage"))


def customer_profile(segmented: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """For each asked name, the buyer with that exact name and the lowest id."""
    pool = segmented if names is None else segmented.join(names.select("name").distinct(), "name",
                                                          "left_semi")
    best = pool.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min_by(F.struct("customer_id", "recency", "frequency", "monetary", "rfm_score", "segment"),
                 F.col("customer_id")).alias("_b"))
    return best.select("name", "_b.customer_id", "_b.recency", "_b.frequency", "_b.monetary",
                       "_b.rfm_score", "_b.segment")


def rfm_histograms(metrics: DataFrame, bins: dict | None = None) -> DataFrame:
    """Equal-width distributions of the three metrics (20, 10 and 20 bins)."""
    from shopfloor.functions.binning import equal_width_histogram
    bins = bins or {"recency": 20, "frequency": 10, "monetary": 20}
    long = metrics.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in METRICS])))
    return equal_width_histogram(long, "v", bins, count_name="buyers", group="metric")


def fallen_segments(segmented: DataFrame, before, after) -> DataFrame:
    """Buyers in a high-tier segment at cut-off ``before`` and in a low-tier one at ``after``."""
    high = [name for name, tier, _ in SEGMENT_TIERS if tier == "high"]
    low = [name for name, tier, _ in SEGMENT_TIERS if tier == "low"]
    pairs = segmented.groupBy("customer_id").agg(
        F.max(F.when(F.col("cutoff") == F.lit(before), F.col("segment"))).alias("from_segment"),
        F.max(F.when(F.col("cutoff") == F.lit(after), F.col("segment"))).alias("to_segment"))
    return pairs.where(F.col("from_segment").isin(high) & F.col("to_segment").isin(low))


def cohort_retention(known: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: buyers, their share of the cohort and revenue."""
    month = (F.year("sale_date") * 12 + F.month("sale_date")).alias("month")
    monthly = known.groupBy("customer_id", month).agg(F.sum("total_amount").alias("revenue"))
    dated = monthly.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    cells = dated.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    year = F.floor((F.col("first") - 1) / 12)
    return cells.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", year, F.col("first") - 12 * year).alias("cohort"), "months_since", "cohort_size",
        "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


def buying_habits(known: DataFrame, as_of) -> DataFrame:
    """Per buyer up to ``as_of``, in steps: days since the last purchase, and purchase days in the year before it."""
    day = F.lit(as_of)
    past = known.where(F.col("sale_date") <= day)
    per = past.groupBy("customer_id").agg(
        F.datediff(day, F.max("sale_date")).alias("idle"),
        F.count(F.when(F.col("sale_date") > F.date_sub(day, 365), 1)).alias("recent"))
    return per.select("customer_id", F.least(F.floor(F.log2(F.col("idle") + 1.0)), F.lit(10)).alias("idle"),
                      F.least(F.floor(2 * F.log2(F.col("recent") + 1.0)), F.lit(16)).alias("recent"))


def repurchase_probability(known: DataFrame, as_of: dt.date, days: int = 90, weight: float = 20.0) -> DataFrame:
    """Chance that each buyer purchases again within ``days`` after ``as_of``, from sales up to that day only.

    Buyers as they stood ``days`` earlier are grouped by :func:`buying_habits`; the share of each group that came back
    since, drawn towards the share of all who bought as often (by ``weight`` buyers), is the chance of those in that group now.
    """
    past = known.where(F.col("sale_date") <= F.lit(as_of))
    then = F.date_sub(F.lit(as_of), days)
    back = past.where(F.col("sale_date") > then).select("customer_id").distinct().withColumn("back", F.lit(1.0))
    earlier = buying_habits(past, as_of - dt.timedelta(days=days)).join(back, "customer_id", "left")
    cells = earlier.groupBy("idle", "recent").agg(F.count(F.lit(1)).alias("n"), F.count("back").alias("back"))
    everyone = cells.agg((F.coalesce(F.sum("back"), F.lit(0)) + 1).alias("all_back"), (F.coalesce(F.sum("n"), F.lit(0)) + 2).alias("all_n"))
    base = F.col("all_back") / F.col("all_n")
    often = cells.groupBy("recent").agg(F.sum("n").alias("often_n"), F.sum("back").alias("often_back"))
    # Both tables have one row for each step, so at most 187.
    now = buying_habits(past, as_of).join(F.broadcast(cells), ["idle", "recent"], "left").join(
        F.broadcast(often), "recent", "left").crossJoin(F.broadcast(everyone)).na.fill(0, ["n", "back", "often_n", "often_back"])
    like = (F.col("often_back") + weight * base) / (F.col("often_n") + weight)
    return now.select("customer_id", ((F.col("back") + weight * like) / (F.col("n") + weight)).alias("probability"))
