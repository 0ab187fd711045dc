"""Analyses of small made-up chains, with results worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from tests.conftest import STORES
from tillyield.plans import controls, gaps, loyalty, trends
from tillyield.sources.raw import SourceFolder

def month(m, year=2026):
    return dt.date(year, m, 1)


def test_a_card_added_after_the_close_restates_the_month(spark, chain):
    receipts = [
        (1, 1, 5, "2026-01-10", "2026-02-05"),  # the card came with the second upload
        (1, 1, None, "2026-01-10"),
        (2, 1, None, "2026-01-31", "2026-02-02T00:00:00"),  # uploaded as the books closed: late
        (3, 1, None, "2026-01-31", "2026-02-01T23:59:59"),
        (4, 1, None, "2026-01-20"),
        (4, 4, None, "2026-02-20", "2026-02-20"),  # moved to another month and store
    ]
    lines = [(1, 1, 1, 10, 0, 0), (2, 1, 2, 20, 0, 0), (3, 1, 3, 40, 0, 0), (4, 1, 1, 80, 0, 0)]
    expected = {
        (1, month(1)): (130, 70, -60, 0, 10, 3, 3, 1, 1),
        (4, month(2)): (80, 80, 0, 0, 0, 1, 1, 0, 0),
    }
    for order in (receipts, receipts[::-1]):
        got = {tuple(r[:2]): tuple(r[2:]) for r in controls.month_close_restatement(spark, chain(order, lines)).collect()}
        assert got == expected


def test_every_uploaded_line_has_one_outcome(spark, chain):
    receipts = [(1, 1, None, "2026-01-10"), (2, 1, None, "2000-01-01"), (3, 1, None, "2026-01-11")]
    lines = [(1, 1, 1, 10, 1, None), (3, 4, 1, 0, 0, 0), (2, 1, 1, 20, 0, 0), (8, 1, 1, 40, 0, 0), (3, 2, 1, 80, 0, 8)]
    folder = chain(receipts, lines)
    with open(f"{folder}/fct_order_line.csv", "a", encoding="utf-8") as out:
        out.write("1,1,1,1,10,1,\n1,1,1,1,10,1,\n8,1,1,1,40,0,0\n")
    got = {tuple(r[:3]): (r["line_rows"], r["order_count"], float(r["net_revenue"])) for r in controls.sales_reconciliation(spark, folder).collect()}
    assert got == {
        (1, month(1), "sale"): (2, 2, 81.0),
        (1, month(1), "non_sale"): (1, 1, 0.0),
        (1, month(1), "repeated_upload"): (2, 1, 18.0),
        (1, month(1, 2000), "date_out_of_span"): (1, 1, 20.0),
        (None, None, "missing_header"): (1, 1, 40.0),
        (None, None, "repeated_upload"): (1, 1, 40.0),
    }


def test_the_last_of_march_meets_the_last_of_february(spark, chain):
    days = ["2025-11-01", "2025-11-08", "2026-02-01", "2026-02-28", "2026-03-31", "2026-03-30"]
    receipts = [(i, 77 if i == 5 else 1, None, d) for i, d in enumerate(days)]
    folder = chain(receipts, [(i, 1, 1, 10 * 2**i, 5 * i, 0) for i in range(6)])
    rows = trends.kpi_time_comparisons(spark, folder).where("kpi in ('list_amount', 'promo_rate')").collect()
    assert len(rows) == (4 + 2 + 1) * 212 * 2
    value = {(r["level"], r["region_name"], r["store_id"], r["cal_date"], r["kpi"]): r for r in rows}
    last = value["store", "East", 1, dt.date(2026, 3, 31), "list_amount"]
    assert (last["mtd_value"], last["prior_mtd_value"], last["mtd_growth"]) == (160, 120, pytest.approx(1 / 3))
    assert value["company", None, None, dt.date(2026, 3, 31), "list_amount"]["mtd_value"] == 160 + 320  # a store not in the master
    rate = value["region", "East", None, dt.date(2026, 3, 31), "promo_rate"]
    assert (rate["day_value"], rate["prior_day_value"], rate["prior_mtd_value"]) == (20 / 160, None, 25 / 120)
    first = [value["store", "East", 1, dt.date(2025, 11, d), "list_amount"] for d in (1, 6, 7, 8, 14)]
    assert [r["prior_day_value"] for r in first[:2]] == [None, 0]
    assert [r["week_value"] for r in first] == [None, None, 10, 20, 20]
    assert [r["prior_week_value"] for r in first] == [None] * 4 + [10]
    assert all(r["prior_mtd_value"] is None for r in first)


def test_gaps_need_half_of_the_peers(spark, chain):
    stores = [*STORES[:3], "5,E,East,X,2020-01-01", "6,F,East,X,2020-01-01", STORES[3]]
    receipts = [(s, s, None, "2026-01-10") for s in (1, 2, 3, 4, 5)]  # store 6 is idle, store 4 alone in its region
    lines = [(s, 1, 1, 10, 0, 0) for s in (1, 2, 4, 5)] + [(1, 2, 1, 30, 0, 0), (2, 2, -1, -10, 0, 0), (3, 3, 1, 5, 0, 0), (4, 9, 1, 1, 0, 0)]
    got = {tuple(r[:2]): tuple(r[2:]) for r in gaps.store_assortment_gaps(spark, chain(receipts, lines, stores)).collect()}
    # Of three peers two must sell a product: product 1 is sold by three stores, 2 by two (a return counts), 3 by one.
    assert got == {(3, 1): (3, 3, 10.0), (3, 2): (3, 2, 10.0), (5, 2): (3, 2, 10.0)}
    with open(f"{chain(receipts[:3], lines[:2], stores)}/fct_order_line.csv", "a", encoding="utf-8") as out:
        out.write("3,1,3,1,5,0,0\n2,2,3,1,5,0,0\n")
    half = gaps.store_assortment_gaps(spark, SourceFolder(out.name.rpartition("/")[0], "csv")).collect()
    assert {tuple(r[:4]) for r in half} == {(3, 1, 2, 2), (1, 3, 2, 2)}
    less = gaps.store_assortment_gaps(spark, SourceFolder(out.name.rpartition("/")[0], "csv"), 1.01).collect()
    assert less == []


def test_a_cohort_keeps_its_idle_months(spark, chain):
    receipts = [(1, 1, 5, "2026-02-10"), (2, 1, 6, "2026-02-11"), (3, 1, 5, "2026-04-01"), (4, 1, 8, "2026-05-01"), (5, 1, None, "2026-03-01")]
    lines = [(1, 1, 1, 10, 1, 0), (2, 1, 1, 10, 0, 0), (3, 1, 4, 40, 0, 4), (4, 1, 1, 5, 0, 0), (5, 1, 1, 99, 0, 0)]
    got = {tuple(r[:2]): tuple(r[2:]) for r in loyalty.member_cohort_retention(spark, chain(receipts, lines)).collect()}
    assert got == {
        (month(2), month(2)): (0, 2, 2, 1.0, 2, Decimal("19.00"), 0.05, 9.5),
        (month(2), month(3)): (1, 2, 0, 0.0, 0, Decimal("0.00"), None, 9.5),
        (month(2), month(4)): (2, 2, 1, 0.5, 1, Decimal("36.00"), 0.1, 27.5),
        (month(2), month(5)): (3, 2, 0, 0.0, 0, Decimal("0.00"), None, 27.5),
        (month(5), month(5)): (0, 1, 1, 1.0, 1, Decimal("5.00"), 0.0, 5.0),
    }


def test_promotion_response_ignores_a_products_size(spark, chain):
    weeks = ["2025-11-03", "2025-11-10", "2025-11-17"]
    receipts = [(i, 1, None, d) for i, d in enumerate([*weeks, "2025-11-02"])]

    def response(scale):
        promoted = [(i, 1, scale * units, 100, promo, 0) for i, (units, promo) in enumerate([(10, 0), (20, 10), (40, 20), (99, 90)])]
        never = [(i, 2, units, 50, 0, 0) for i, units in enumerate([3, 7, -1])]
        return {r["category_id"]: tuple(r[1:]) for r in gaps.promo_response(spark, chain(receipts, promoted + never)).collect()}

    got = response(1)
    assert got[1] == (1, 3, 0.1, pytest.approx(math.log(2) / 0.1)) and got[2] == (1, 2, 0.0, None)
    assert response(50)[1] == pytest.approx(got[1])


def test_drivers_add_up_to_the_change(spark, chain):
    receipts = [(1, 1, None, "2026-01-10"), (2, 1, None, "2026-01-11"), (3, 1, None, "2026-02-10"), (4, 77, None, "2026-02-10")]
    lines = [(1, 1, 2, 20, 0, 0), (2, 1, 2, 20, 4, 0), (3, 1, 8, 160, 40, 0), (4, 1, 1, 7, 0, 0)]
    got = {tuple(r[:4]): tuple(r[4:]) for r in trends.revenue_change_drivers(spark, chain(receipts, lines)).collect()}
    # From 2 orders x 2 units x 10 x 0.9 to 1 order x 8 units x 20 x 0.75.
    effects = (pytest.approx(-18), pytest.approx(54), pytest.approx(72), pytest.approx(-24))
    assert got["store", "East", 1, month(2)] == (120, 36, 84, *effects)
    assert got["store", "East", 1, month(1)] == (36, 0, 36, None, None, None, None)
    assert got["store", "East", 1, month(3)] == (0, 120, -120, None, None, None, None)
    assert ("store", "East", 1, month(4)) not in got and got["region", None, None, month(2)][0] == 7
    company = got["company", None, None, month(2)]
    assert company[:3] == (127, 36, 91) and sum(company[3:]) == pytest.approx(91)


def test_a_segment_of_members_only_counts_as_mix(spark, chain):
    receipts = [(1, 1, 5, "2026-01-10"), (2, 1, None, "2026-01-11")]
    lines = [(1, 1, 1, 60, 6, 0), (1, 2, 1, 40, 0, 8), (2, 1, 1, 50, 1, 0)]
    got = {(r["dimension"], r["category_id"]): r for r in loyalty.member_gap_drivers(spark, chain(receipts, lines)).collect()}
    tea, home = got["category", 1], got["category", 2]
    assert (tea["member_rate"], tea["nonmember_rate"], tea["rate_multiple"]) == (0.1, 0.02, pytest.approx(5))
    assert (tea["depth_effect"], tea["mix_effect"]) == (pytest.approx(1.6 / 2 * 0.08), pytest.approx(-0.4 * 0.06))
    assert (home["nonmember_rate"], home["nonmember_aov"], home["member_revenue_share"]) == (None, None, 1.0)
    assert (home["depth_effect"], home["mix_effect"]) == (0.0, pytest.approx(0.4 * 0.2))
    east = got["region", None]
    assert east["depth_effect"] + east["mix_effect"] == pytest.approx(0.14 - 0.02)
    assert sum(r["depth_effect"] + r["mix_effect"] for r in (tea, home)) == pytest.approx(0.14 - 0.02)


def test_a_store_is_established_after_one_whole_month(spark, chain):
    stores = ["1,A,East,X,2020-01-01", "2,B,East,X,2026-02-01", "3,C, East,X,2026-02-02"]
    receipts = [(10 * m + s, s, None, f"2026-0{m}-15") for m in (2, 3) for s in (1, 2, 3, 9)]
    lines = [(10 * m + s, 1, 1, 10**s % 99991 * m, 0, 0) for m in (2, 3) for s in (1, 2, 3, 9)]
    unknown = 10**9 % 99991
    got = {tuple(r[:3]): tuple(r[3:]) for r in trends.same_store_growth(spark, chain(receipts, lines, stores)).collect()}
    assert got["region", "East", month(3)] == (3330, 2220, 0.5, 2, 330, 220, 0.5)
    assert got["region", "East", month(2)] == (2220, 0, None, 1, 20, 0, None)
    assert got["company", None, month(3)][:2] == (3330 + 3 * unknown, 2220 + 2 * unknown)
    assert got["region", "East", month(4)] == (0, 3330, -1.0, 3, 0, 3330, -1.0) and len(got) == 12
