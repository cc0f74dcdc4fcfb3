"""Customer segmentation jobs: RFM metrics, scores, segments and their reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import rfm as R
from shopfloor.operators.sales import known_sales
from shopfloor.session import cut_lineage, new_work_dir
from shopfloor.sources.files import export_csv
from shopfloor.sources.tables import Tables


def _metrics(t: Tables) -> DataFrame:
    return R.rfm_metrics(R.buyer_state(known_sales(t.purchases, t.products, t.customers)))


def _segmented(t: Tables) -> DataFrame:
    return R.segment_customers(_metrics(t), t.customers)


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per buying customer."""
    return _metrics(Tables(spark, root))


def _scores(spark, root, rule):
    ranked = R.ranked_metrics(_metrics(Tables(spark, root)))
    return R.score(ranked, rule).select("customer_id", "r_score", "f_score", "m_score")


def rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quintile scores from exact positions (ties split by customer id)."""
    return _scores(spark, root, "quintile")


def rfm_small_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rank-proportional scores, the rule for fewer than five buyers."""
    return _scores(spark, root, "small")


def rfm_percentile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Percentile-rank scores where tied values share a score."""
    return _scores(spark, root, "percentile")


def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    """Scored and segmented buyers; exports the buyers and the segment statistics as CSV."""
    segmented = cut_lineage(_segmented(Tables(spark, root)), "segmented")
    out = new_work_dir(spark, "customer_segmentation")
    export_csv(segmented, f"{out}/customers")
    export_csv(R.segment_stats(segmented), f"{out}/segment_stats")
    return segmented


def segment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment counts, rounded averages, revenue and share of buyers."""
    return R.segment_stats(_segmented(Tables(spark, root)))


def portfolio_overview(spark: SparkSession, root: str) -> DataFrame:
    """Buyer count, mean customer value, total revenue and the top-revenue segment."""
    segmented = _segmented(Tables(spark, root))
    return R.portfolio_overview(segmented, R.segment_stats(segmented))


def top_customers_per_segment(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending buyers of each segment."""
    return R.top_customers_per_segment(_segmented(Tables(spark, root)), k)


def segment_playbook(spark: SparkSession, root: str) -> DataFrame:
    """Customer count, strategy, actions and message per segment present."""
    return R.segment_playbook(_segmented(Tables(spark, root)))


def segment_priority(spark: SparkSession, root: str) -> DataFrame:
    """Priority tier and order within it per segment present."""
    return R.segment_priority(R.segment_stats(_segmented(Tables(spark, root))))


def format_segment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Segment statistics as report text."""
    return R.format_segment_stats(R.segment_stats(_segmented(Tables(spark, root))))


def customer_profile(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame:
    """Profiles of buyers looked up by exact name (every buyer name by default)."""
    return R.customer_profile(_segmented(Tables(spark, root)), names)


def rfm_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of recency (20 bins), frequency (10) and monetary value (20)."""
    return R.rfm_histograms(_metrics(Tables(spark, root)))


def _segmented_at(t: Tables, cutoffs: list) -> DataFrame:
    state = R.buyer_state_at_cutoffs(known_sales(t.purchases, t.products, t.customers), cutoffs)
    metrics = R.rfm_metrics(state, ["cutoff"])
    return R.segment_buyers(metrics, ["cutoff"])


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        out.append(end)
        y, m = nxt.year, nxt.month


def segment_migration(spark: SparkSession, root: str, before: str = "2023-12-31",
                      after: str = "2024-12-31") -> DataFrame:
    """How buyers moved between segments from one cut-off to the next
    (``None`` for buyers new after the first cut-off)."""
    b, a = dt.date.fromisoformat(before), dt.date.fromisoformat(after)
    seg = _segmented_at(Tables(spark, root), [b, a])
    pairs = seg.groupBy("customer_id").agg(
        F.max(F.when(F.col("cutoff") == F.lit(b), F.col("segment"))).alias("from_segment"),
        F.max(F.when(F.col("cutoff") == F.lit(a), F.col("segment"))).alias("to_segment"))
    return (pairs.where(F.col("to_segment").isNotNull())
            .groupBy(F.coalesce("from_segment", F.lit("None")).alias("from_segment"), "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def monthly_segment_history(spark: SparkSession, root: str, first: str = "2022-01-31",
                            last: str = "2024-12-31") -> DataFrame:
    """Segment sizes and revenue at every month end, each month scored on its own."""
    cutoffs = month_ends(dt.date.fromisoformat(first).replace(day=1), dt.date.fromisoformat(last))
    seg = _segmented_at(Tables(spark, root), cutoffs)
    return (seg.groupBy(F.col("cutoff").alias("month_end"), "segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("monetary").cast("decimal(28,2)").alias("revenue")))


def customer_reactivation_list(spark: SparkSession, root: str, before: str = "2023-12-31",
                               after: str = "2024-12-31") -> DataFrame:
    """Buyers who fell from a high-tier to a low-tier segment between two dates, with what they spent, for a win-back campaign."""
    t = Tables(spark, root)
    b, a = dt.date.fromisoformat(before), dt.date.fromisoformat(after)
    state = cut_lineage(R.buyer_state_at_cutoffs(known_sales(t.purchases, t.products, t.customers), [b, a]), "buyer_state")
    fallen = R.fallen_segments(R.segment_buyers(R.rfm_metrics(state, ["cutoff"]), ["cutoff"]), b, a)
    latest = state.where(F.col("cutoff") == F.lit(a)).select("customer_id", "last_purchase", "monetary")
    return (fallen.join(latest, "customer_id").join(t.customers.select("customer_id", "name", "email"), "customer_id")
            .select("customer_id", "name", "email", "from_segment", "to_segment", "last_purchase", "monetary"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the customers first won in each month buy in later months, and what they spend."""
    t = Tables(spark, root)
    return R.cohort_retention(known_sales(t.purchases, t.products, t.customers))


def repurchase_probability(spark: SparkSession, root: str, as_of: str = "2024-09-30", days: int = 90) -> DataFrame:
    """How likely each buyer is to purchase again within ``days``, learned from the period before ``as_of``."""
    t = Tables(spark, root)
    return R.repurchase_probability(known_sales(t.purchases, t.products, t.customers), dt.date.fromisoformat(as_of), days)


def segmentation_sql(cutoff: str | None = None) -> str:
    """SQL body (CTEs ending in ``seg``) of the segmentation of buyers up to ``cutoff``."""
    upto = f"AND s.sale_date <= DATE '{cutoff}'" if cutoff else ""
    bound = {">=": ">=", "<=": "<="}
    from shopfloor.functions.segments import FALLBACK_SEGMENT, SEGMENT_RULES
    cases = " ".join(
        f"WHEN r_score {bound[r[0]]} {r[1]} AND f_score {bound[f[0]]} {f[1]} "
        f"AND m_score {bound[m[0]]} {m[1]} THEN '{name}'" for name, r, f, m in SEGMENT_RULES)
    return f"""
known AS (SELECT s.* FROM purchases s
          WHERE s.product_id IN (SELECT product_id FROM products)
            AND s.customer_id IN (SELECT customer_id FROM customers) {upto}),
st AS (SELECT customer_id, max(sale_date) AS last_purchase, count(*) AS frequency,
              CAST(sum(total_amount) AS DECIMAL(28,2)) AS monetary FROM known GROUP BY customer_id),
m AS (SELECT customer_id, CAST(((SELECT max(last_purchase) FROM st) + 1) - last_purchase AS INT) AS recency,
             frequency, monetary FROM st),
rk AS (SELECT *, count(*) OVER () AS n,
              row_number() OVER (ORDER BY recency, customer_id) AS rk, rank() OVER (ORDER BY recency) AS rr,
              row_number() OVER (ORDER BY frequency, customer_id) AS fk, rank() OVER (ORDER BY frequency) AS fr,
              row_number() OVER (ORDER BY monetary, customer_id) AS mk, rank() OVER (ORDER BY monetary) AS mr
       FROM m),
sc AS (SELECT customer_id, recency, frequency, monetary,
         CAST(CASE WHEN n < 5 THEN least(5, greatest(1, floor(6 - 4.0 * (rr - 1) / greatest(1, n - 1))))
              ELSE 6 - greatest(1, (5 * (rk - 1) + n - 2) // greatest(1, n - 1)) END AS INT) AS r_score,
         CAST(CASE WHEN n < 5 THEN least(5, greatest(1, floor(1 + 4.0 * (fr - 1) / greatest(1, n - 1))))
              ELSE greatest(1, (5 * (fk - 1) + n - 2) // greatest(1, n - 1)) END AS INT) AS f_score,
         CAST(CASE WHEN n < 5 THEN least(5, greatest(1, floor(1 + 4.0 * (mr - 1) / greatest(1, n - 1))))
              ELSE greatest(1, (5 * (mk - 1) + n - 2) // greatest(1, n - 1)) END AS INT) AS m_score
       FROM rk),
seg AS (SELECT customer_id, c.name, c.email, c.age, c.gender, recency, frequency, monetary,
               r_score, f_score, m_score,
               CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score,
               CASE {cases} ELSE '{FALLBACK_SEGMENT}' END AS segment
        FROM sc LEFT JOIN customers c USING (customer_id))
"""


_SEG = segmentation_sql()

RFM_METRICS_SQL = f"WITH {_SEG} SELECT customer_id, recency, frequency, monetary FROM m"

RFM_QUINTILE_SCORES_SQL = f"""WITH {_SEG}
SELECT customer_id, CAST(6 - greatest(1, (5 * (rk - 1) + n - 2) // (n - 1)) AS INT) AS r_score,
       CAST(greatest(1, (5 * (fk - 1) + n - 2) // (n - 1)) AS INT) AS f_score,
       CAST(greatest(1, (5 * (mk - 1) + n - 2) // (n - 1)) AS INT) AS m_score FROM rk"""

RFM_SMALL_SCORES_SQL = f"""WITH {_SEG}
SELECT customer_id,
  CAST(least(5, greatest(1, floor(6 - 4.0 * (rr - 1) / greatest(1, n - 1)))) AS INT) AS r_score,
  CAST(least(5, greatest(1, floor(1 + 4.0 * (fr - 1) / greatest(1, n - 1)))) AS INT) AS f_score,
  CAST(least(5, greatest(1, floor(1 + 4.0 * (mr - 1) / greatest(1, n - 1)))) AS INT) AS m_score FROM rk"""

RFM_PERCENTILE_SCORES_SQL = f"""WITH {_SEG}
SELECT customer_id,
  CAST(least(5, greatest(1, floor(6 - 5.0 * rr / n))) AS INT) AS r_score,
  CAST(least(5, greatest(1, floor(1 + 4.0 * fr / n))) AS INT) AS f_score,
  CAST(least(5, greatest(1, floor(1 + 4.0 * mr / n))) AS INT) AS m_score FROM rk"""

CUSTOMER_SEGMENTATION_SQL = f"WITH {_SEG} SELECT * FROM seg"

_STATS = """stats AS (SELECT segment, count(*) AS count, round_even(avg(recency), 2) AS avg_recency,
       round_even(avg(frequency), 2) AS avg_frequency, round_even(avg(CAST(monetary AS DOUBLE)), 2) AS avg_monetary,
       round_even(CAST(sum(monetary) AS DOUBLE), 2) AS total_revenue, round_even(avg(age), 2) AS avg_age
  FROM seg GROUP BY segment)"""

SEGMENT_STATS_SQL = f"""WITH {_SEG}, {_STATS}
SELECT *, round_even(count * 100.0 / sum(count) OVER (), 1) AS percentage FROM stats"""

PORTFOLIO_OVERVIEW_SQL = f"""WITH {_SEG}, {_STATS},
top AS (SELECT segment, total_revenue FROM stats ORDER BY total_revenue DESC, segment LIMIT 1)
SELECT (SELECT count(*) FROM seg) AS buyers, (SELECT avg(CAST(monetary AS DOUBLE)) FROM seg) AS avg_customer_value,
       (SELECT CAST(sum(monetary) AS DECIMAL(28,2)) FROM seg) AS total_revenue,
       top.segment AS top_segment, top.total_revenue AS top_segment_revenue FROM top"""

TOP_CUSTOMERS_PER_SEGMENT_SQL = f"""WITH {_SEG},
r AS (SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY monetary DESC, customer_id) AS INT)
             AS rank, customer_id, name, monetary FROM seg)
SELECT * FROM r WHERE rank <= 3"""

SEGMENT_PRIORITY_SQL = f"""WITH {_SEG},
tiers(segment, tier, tier_order) AS (VALUES
  ('Champions', 'high', 1), ('Loyal Customers', 'high', 2), ('Cannot Lose Them', 'high', 3),
  ('At Risk', 'high', 4), ('Potential Loyalists', 'medium', 1), ('Need Attention', 'medium', 2),
  ('Promising', 'medium', 3), ('New Customers', 'low', 1), ('About to Sleep', 'low', 2),
  ('Hibernating', 'low', 3), ('Lost', 'low', 4))
SELECT DISTINCT t.segment, t.tier, t.tier_order FROM seg JOIN tiers t USING (segment)"""

CUSTOMER_PROFILE_SQL = f"""WITH {_SEG}
SELECT name, arg_min(customer_id, customer_id) AS customer_id, arg_min(recency, customer_id) AS recency,
       arg_min(frequency, customer_id) AS frequency, arg_min(monetary, customer_id) AS monetary,
       arg_min(rfm_score, customer_id) AS rfm_score, arg_min(segment, customer_id) AS segment
FROM seg WHERE name IS NOT NULL GROUP BY name"""

RFM_HISTOGRAMS_SQL = f"""WITH {_SEG},
long AS (SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v, 20 AS b FROM m
         UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE), 10 FROM m
         UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE), 20 FROM m),
bounds AS (SELECT metric, min(v) AS lo, (max(v) - min(v)) / max(b) AS w, max(b) AS b FROM long GROUP BY metric),
x AS (SELECT l.metric, CAST(CASE WHEN w = 0 THEN 1 ELSE least(floor((v - lo) / w) + 1, bounds.b) END AS INT) AS bin,
             lo, w FROM long l JOIN bounds USING (metric))
SELECT metric, bin, lo + (bin - 1) * w AS lower, lo + (bin - 1) * w + w AS upper, count(*) AS buyers
FROM x GROUP BY metric, bin, lo, w"""

def _migration_sql() -> str:
    def renamed(cutoff, suffix):
        body = segmentation_sql(cutoff)
        for name in ("known", "st", "m", "rk", "sc", "seg"):
            body = body.replace(f"{name} AS (", f"{name}_{suffix} AS (")
            body = body.replace(f"FROM {name}\n", f"FROM {name}_{suffix}\n")
            body = body.replace(f"FROM {name})", f"FROM {name}_{suffix})")
            body = body.replace(f"FROM {name} ", f"FROM {name}_{suffix} ")
        return body
    return f"""WITH {renamed('2023-12-31', 'a')}, {renamed('2024-12-31', 'b')}
SELECT coalesce(a.segment, 'None') AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM seg_b b LEFT JOIN seg_a a USING (customer_id) GROUP BY 1, 2"""


SEGMENT_MIGRATION_SQL = _migration_sql()


def _renamed_segmentation(cutoff: str, suffix: str) -> str:
    body = segmentation_sql(cutoff)
    for name in ("known", "st", "m", "rk", "sc", "seg"):
        body = body.replace(f"{name} AS (", f"{name}_{suffix} AS (")
        body = body.replace(f"FROM {name}\n", f"FROM {name}_{suffix}\n")
        body = body.replace(f"FROM {name})", f"FROM {name}_{suffix})")
        body = body.replace(f"FROM {name} ", f"FROM {name}_{suffix} ")
    return body


def _monthly_history_sql() -> str:
    ends = month_ends(dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    ctes = ", ".join(_renamed_segmentation(e.isoformat(), f"c{i}") for i, e in enumerate(ends))
    unions = "\nUNION ALL ".join(
        f"SELECT DATE '{e.isoformat()}' AS month_end, segment, count(*) AS customers, "
        f"CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue FROM seg_c{i} GROUP BY segment"
        for i, e in enumerate(ends))
    return f"WITH {ctes}\n{unions}"


MONTHLY_SEGMENT_HISTORY_SQL = _monthly_history_sql()

CUSTOMER_REACTIVATION_LIST_SQL = f"""WITH {_renamed_segmentation('2023-12-31', 'a')}, {_renamed_segmentation('2024-12-31', 'b')}
SELECT b.customer_id, b.name, b.email, a.segment AS from_segment, b.segment AS to_segment, s.last_purchase, s.monetary
FROM seg_b b JOIN seg_a a USING (customer_id) JOIN st_b s USING (customer_id)
WHERE a.segment IN ('Champions', 'Loyal Customers', 'Cannot Lose Them', 'At Risk')
  AND b.segment IN ('New Customers', 'About to Sleep', 'Hibernating', 'Lost')"""

COHORT_RETENTION_SQL = """
WITH d AS (SELECT s.customer_id, date_trunc('month', s.sale_date) AS m, s.total_amount
           FROM purchases s JOIN products USING (product_id) JOIN customers USING (customer_id)),
f AS (SELECT customer_id, min(m) AS c FROM d GROUP BY customer_id),
n AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(date_diff('month', c, m) AS INT) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM d JOIN f USING (customer_id) JOIN n USING (c) GROUP BY c, m, cohort_size"""

FORMAT_SEGMENT_STATS_SQL = f"""WITH {_SEG}, {_STATS},
p AS (SELECT *, round_even(count * 100.0 / sum(count) OVER (), 1) AS percentage FROM stats)
SELECT segment, '$' || format('{{:,.2f}}', round_even(avg_monetary, 2)) AS avg_monetary,
       '$' || format('{{:,.2f}}', round_even(total_revenue, 2)) AS total_revenue,
       format('{{:.1f}}', round_even(avg_recency, 1)) || ' days' AS avg_recency,
       format('{{:.1f}}', round_even(avg_frequency, 1)) || ' purchases' AS avg_frequency,
       format('{{:.1f}}', round_even(percentage, 1)) || '%' AS percentage
FROM p"""


def _playbook_values() -> str:
    from shopfloor.functions.segments import SEGMENT_PLAYBOOK

    def q(text):
        return "'" + text.replace("'", "''") + "'"
    return ", ".join(f"({q(s)}, {q(st)}, [{', '.join(q(a) for a in acts)}], {q(msg)})"
                     for s, st, acts, msg in SEGMENT_PLAYBOOK)


SEGMENT_PLAYBOOK_SQL = f"""WITH {_SEG},
book(segment, strategy, actions, message) AS (VALUES {_playbook_values()})
SELECT b.segment, count(*) AS customer_count, b.strategy, b.actions, b.message
FROM seg JOIN book b USING (segment) GROUP BY b.segment, b.strategy, b.actions, b.message"""
