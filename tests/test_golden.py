"""Golden values on the small demo data set and the documented edge cases."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.binning import equal_width_histogram
from shopfloor.operators import forecast as FC
from shopfloor.operators import kpis as K
from shopfloor.operators import rfm as R
from shopfloor.operators import sales as S
from shopfloor.operators.access import session_status

PRICES = [Decimal("1299.99"), Decimal("199.99"), Decimal("89.99"), Decimal("129.99"), Decimal("34.99")]
STOCK = [25, 50, 30, 40, 75]
CATS = ["Electronics", "Electronics", "Appliances", "Sports", "Office"]
AGES = [32, 28, 45, 35, 29, 41, 38, 33]
GENDERS = ["Male", "Female", "Male", "Female", "Other", "Female", "Male", "Female"]
QTY = [1, 2, 1, 1, 3, 1, 1, 2, 1, 2, 1, 3, 1, 2, 1, 1, 2, 1, 1, 4]
DAYS = ([dt.date(2024, 1, 15) + dt.timedelta(days=i) for i in range(8)]
        + [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(12)])


@pytest.fixture(scope="module")
def demo(spark):
    # Made-up names and emails around the demo numbers.
    products = spark.createDataFrame(
        [(i + 1, f"Item {i + 1}", CATS[i], PRICES[i], STOCK[i], None) for i in range(5)],
        "product_id bigint, name string, category string, price decimal(18,2), stock bigint, description string")
    customers = spark.createDataFrame(
        [(i + 1, f"Person {i + 1}", f"p{i + 1}@example.test", None, None, GENDERS[i], AGES[i]) for i in range(8)],
        "customer_id bigint, name string, email string, phone string, address string, gender string, age int")
    rows = []
    for i in range(1, 21):
        p = (i - 1) % 5
        rows.append((i, p + 1, (i - 1) % 8 + 1, QTY[i - 1], PRICES[p], PRICES[p] * QTY[i - 1], DAYS[i - 1]))
    sales = spark.createDataFrame(rows, "sale_id bigint, product_id bigint, customer_id bigint, quantity bigint, "
                                        "unit_price decimal(18,2), total_amount decimal(18,2), sale_date date")
    return products, customers, sales


def test_kpis_and_revenue(demo):
    products, customers, sales = demo
    row = K.kpis(sales, products, customers, "2024-01-20").first()
    assert row.total_revenue == Decimal("8249.68") and row.month_revenue == Decimal("3704.88")
    assert row.total_customers == 8 and row.best_seller == "Item 5"
    assert K.monthly_total(sales, "2024-02-10").first().month_revenue == Decimal("4544.80")
    assert K.monthly_total(sales, "2024-03-10").first().month_revenue == Decimal("0.00")
    best = K.best_selling_product(sales, products).first()
    assert (best.product_id, best.units) == (5, 10)
    known = S.known_sales(sales, products, customers)
    top = [(r.product_name, r.revenue) for r in K.top_products(known, products, None).collect()]
    assert top == [("Item 1", Decimal("5199.96")), ("Item 2", Decimal("1599.92")), ("Item 4", Decimal("649.95")),
                   ("Item 3", Decimal("449.95")), ("Item 5", Decimal("349.90"))]
    cats = {r.category: r.revenue for r in K.category_revenue(known, products).collect()}
    assert cats == {"Electronics": Decimal("6799.88"), "Sports": Decimal("649.95"),
                    "Appliances": Decimal("449.95"), "Office": Decimal("349.90")}
    s = K.sales_summary(known).first()
    assert (s.revenue, s.transactions, s.units) == (Decimal("8249.68"), 20, 32)
    assert s.mean_sale == pytest.approx(412.484)


def test_orphans_count_in_kpis_only(demo):
    products, customers, sales = demo
    without_first = products.where("product_id <> 1")
    assert K.kpis(sales, without_first, customers, "2024-01-20").first().total_revenue == Decimal("8249.68")
    detail = S.sales_detail(sales, without_first, customers)
    assert detail.count() == 16
    assert detail.agg(F.sum("total_amount")).first()[0] == Decimal("3049.72")


EXPECTED_RFM = {1: (4, 3, "1829.96", "335", "Promising"), 2: (3, 3, "559.95", "442", "Potential Loyalists"),
                3: (2, 3, "1519.97", "554", "Champions"), 4: (1, 3, "869.92", "553", "Loyal Customers"),
                5: (8, 2, "194.96", "111", "Lost"), 6: (7, 2, "1559.97", "115", "About to Sleep"),
                7: (6, 2, "234.98", "221", "Lost"), 8: (5, 2, "1479.97", "333", "Promising")}


def test_rfm_demo(demo):
    products, customers, sales = demo
    metrics = R.rfm_metrics(R.buyer_state(S.known_sales(sales, products, customers)))
    seg = R.segment_customers(metrics, customers)
    got = {r.customer_id: (r.recency, r.frequency, str(r.monetary), r.rfm_score, r.segment) for r in seg.collect()}
    assert got == EXPECTED_RFM
    stats = R.segment_stats(seg)
    over = R.portfolio_overview(seg, stats).first()
    assert over.buyers == 8 and over.avg_customer_value == pytest.approx(1031.21, abs=0.005)
    assert (over.top_segment, over.top_segment_revenue) == ("Promising", 3309.93)
    assert sum(r["count"] for r in stats.collect()) == 8


def _metrics(spark, values):
    return spark.createDataFrame([(i + 1, v, v, Decimal(v)) for i, v in enumerate(values)],
                                 "customer_id bigint, recency int, frequency bigint, monetary decimal(28,2)")


def test_quintiles_for_seven_and_eight(spark):
    for values, expected in (([10, 20, 30, 40, 50, 60, 70], [1, 1, 2, 3, 4, 5, 5]),
                             ([1, 2, 3, 4, 5, 6, 7, 8], [1, 1, 2, 3, 3, 4, 5, 5])):
        scored = R.score(R.ranked_metrics(_metrics(spark, values)), "quintile").orderBy("customer_id")
        assert [r.m_score for r in scored.collect()] == expected


def test_small_scores(spark):
    cases = {1: ([5], [1]), 2: ([5, 2], [1, 5]), 3: ([5, 4, 2], [1, 3, 5]), 4: ([5, 4, 3, 2], [1, 2, 3, 5])}
    for n, (r_expected, fm_expected) in cases.items():
        scored = R.score(R.ranked_metrics(_metrics(spark, list(range(1, n + 1)))), "auto").orderBy("customer_id")
        rows = scored.collect()
        assert [r.r_score for r in rows] == r_expected
        assert [r.f_score for r in rows] == fm_expected == [r.m_score for r in rows]


def test_forecast_demo(demo):
    products, customers, sales = demo
    series = FC.daily_series(S.known_sales(sales, products, customers))
    lin = FC.fit_linear(series).first()
    assert (lin.intercept, lin.slope) == pytest.approx((513.642569, -6.789166), abs=1e-6)
    quad = FC.fit_quadratic(series).first()
    assert (quad.a, quad.b, quad.c) == pytest.approx((517.601317, -8.002450, 0.044414), abs=1e-6)
    m = {r.model: r for r in FC.fit_metrics(series).collect()}
    assert m["linear"].mae == pytest.approx(374.9447, abs=1e-4)
    assert m["linear"].r2 == pytest.approx(0.020612, abs=1e-6)
    assert m["quadratic"].residual_std == pytest.approx(458.2650, abs=1e-4)
    for model, first, last, total in (("linear", 316.7568, 119.8710, 6549.42),
                                      ("quadratic", 322.8824, 202.8676, 7705.93)):
        fc = FC.sales_forecast(series, 30, model, 90).orderBy("date").collect()
        assert fc[0].date == dt.date(2024, 2, 13) and fc[-1].date == dt.date(2024, 3, 13)
        assert (fc[0].predicted_sales, fc[-1].predicted_sales) == pytest.approx((first, last), abs=1e-4)
        assert all(r.lower_bound == 0 for r in fc)
        assert sum(r.predicted_sales for r in fc) == pytest.approx(total, abs=0.005)


def test_forecast_short_history_and_falling_trend(spark):
    def series_of(values):
        rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), i, Decimal(v)) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "sale_date date, days_since_start int, total_amount decimal(28,2)")
    assert FC.sales_forecast(series_of([5, 6, 7, 8, 9, 10])).count() == 0
    assert FC.sales_forecast(series_of([5, 6, 7, 8, 9, 10, 11])).count() == 30
    fc = FC.sales_forecast(series_of([70, 60, 50, 40, 30, 20, 10])).orderBy("date").collect()
    assert (fc[1].predicted_sales, fc[1].lower_bound) == (0, 0)
    assert fc[1].upper_bound == pytest.approx(-10, abs=1e-6)


def test_iso_week_at_year_end(spark):
    fc = spark.createDataFrame([(dt.date(2024, 12, 30), 1.0)], "date date, predicted_sales double")
    r = FC.forecast_weekly(fc).first()
    assert (r.iso_year, r.iso_week) == (2025, 1)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 5, 10]], "v int")
    bins = {r.bin: r["count"] for r in equal_width_histogram(df, "v", 10).collect()}
    assert bins == {1: 1, 6: 1, 10: 1}
    same = spark.createDataFrame([(4,), (4,)], "v int")
    assert [(r.bin, r["count"]) for r in equal_width_histogram(same, "v", 10).collect()] == [(1, 2)]


def test_session_expiring_exactly_now(spark):
    now = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
    sessions = spark.createDataFrame([(1, 1, now), (2, 1, now + dt.timedelta(hours=1))],
                                     "session_id bigint, user_id bigint, expires_at timestamp")
    users = spark.createDataFrame([(1, 1, True)], "user_id bigint, role_id bigint, is_active boolean")
    roles = spark.createDataFrame([(1,)], "role_id bigint")
    got = {r.session_id: (r.valid, r.purgeable) for r in session_status(sessions, users, roles, now).collect()}
    assert got == {1: (False, False), 2: (True, False)}


def test_single_row_style_edits(spark, demo):
    from shopfloor.operators import maintenance as M
    products, customers, _ = demo
    new = spark.createDataFrame([(1, "Lamp", "Home", Decimal("9.99"), 3, None),
                                 (2, "", "Home", Decimal("9.99"), 3, None)],
                                "seq bigint, name string, category string, price decimal(18,2), stock bigint, "
                                "description string")
    grown = M.insert_products(products, new)
    assert grown.count() == 6 and grown.where("product_id = 6 AND name = 'Lamp'").count() == 1
    upd = spark.createDataFrame([(3, 2, "Phone", "Electronics", Decimal("5.00"), 1, None),
                                 (4, 99, "Ghost", "X", Decimal("5.00"), 1, None)],
                                "seq bigint, product_id bigint, name string, category string, "
                                "price decimal(18,2), stock bigint, description string")
    changed = {r.product_id: r.name for r in M.update_products(products, upd).collect()}
    assert changed[2] == "Phone" and 99 not in changed
    ids = spark.createDataFrame([(1,), (1,)], "product_id bigint")
    assert M.delete_products(products, ids).count() == 4
    # Made-up customer rows: an email already held, then a new email used twice.
    people = spark.createDataFrame([(1, "A", "p1@example.test"), (2, "B", "fresh@example.test"),
                                    (3, "C", "fresh@example.test")], "seq bigint, name string, email string")
    added = M.insert_customers(customers, people)
    assert added.where("email = 'fresh@example.test'").count() == 1 and added.count() == 9
    assert added.where("email = 'fresh@example.test'").first().name == "B"
