"""Audits, promotions and openings of small made-up chains, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tillyield.plans import audits, openings, promotions, star


def test_discounts_need_a_known_card_and_a_list_amount(spark, chain):
    receipts = [(1, 1, None, "2026-01-05"), (2, 1, 8, "2026-01-05"), (3, 1, 1, "2026-01-05"), (4, 1, 1, "2026-01-06")]
    lines = [(1, 1, 1, 10, 0, 1), (2, 1, 1, 10, 11, 1), (3, 1, 1, 10, 5, 5), (4, 1, -1, -10, 2, -1), (4, 2, -1, -10, -3, 0), (1, 2, 1, 10, 1, None)]
    got = {tuple(r[:3]) for r in audits.discount_control_audit(spark, chain(receipts, lines)).collect()}
    assert got == {(1, 1, "no_card"), (2, 1, "unknown_card"), (2, 1, "over_list"), (4, 1, "wrong_sign")}


def test_refunds_are_held_against_earlier_purchases(spark, chain):
    receipts = [(i, i % 2 + 1, 7, f"2026-01-{i:02}") for i in range(1, 6)] + [(6, 1, None, "2026-01-06"), (7, 1, 8, "2026-01-07")]
    lines = [
        (1, 1, 4, 40, 4, 0),
        (2, 1, -1, -9, 0, 0),  # the price paid
        (3, 1, -1, -10, 0, 0),  # more than the 9 paid for each
        (4, 1, -3, -27, 0, 0),  # five in all, but four were bought
        (5, 2, -1, -20, 0, 0),
        (6, 1, -1, -10, 0, 0),
        (7, 1, -1, -10, 0, 0),
        (7, 1, 5, 50, 0, 0),  # bought at the moment of the return
    ]
    got = {r["order_id"]: (r["finding"], r["bought_units"], r["paid"], r["returned_units"]) for r in audits.refund_audit(spark, chain(receipts, lines)).collect()}
    assert got == {
        2: ("ok", 4, 36, 1),
        3: ("above_price_paid", 4, 36, 2),
        4: ("more_than_bought", 4, 36, 5),
        5: ("no_purchase", 0, 0, 1),
        6: ("no_card", None, None, None),
        7: ("no_purchase", 0, 0, 1),
    }


def test_shared_cards_show_in_runs_of_receipts(spark, chain):
    folder = chain([(i, s, c, "2026-01-05") for i, s, c in [(1, 1, 7), (2, 2, 7), (3, 1, 7), (4, 1, 8), (5, 4, 8), (6, 1, 9), (7, 1, 9), (8, 1, 9)]],
                   [(i, 1, 1, 10, 0, 1) for i in range(1, 9)])
    times = {1: "10:00:00", 2: "11:00:00", 3: "12:00:00", 6: "10:00:00", 7: "11:00:01", 8: "12:00:00"}
    with open(f"{folder}/fct_order.csv", encoding="utf-8") as rows:
        text = [line.split(",") for line in rows.read().splitlines()]
    for row in text[1:]:
        row[3] = f"2026-01-05T{times.get(int(row[0]), '15:00:00')}"
    with open(f"{folder}/fct_order.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(map(",".join, text)) + "\n")
    got = {r["member_id"]: (r["receipts"], r["stores"], r["cities"], r["member_discount"]) for r in audits.shared_card_audit(spark, folder).collect()}
    assert got == {7: (3, 2, 1, 3), 8: (2, 2, 2, 2)}


def test_caps_recover_what_is_above_them(spark, chain):
    receipts = [(1, 1, None, "2026-01-05"), (2, 1, None, "2026-01-06")]
    lines = [(1, 1, 1, 100, 10, 0), (1, 1, 1, 100, 30, 0), (1, 1, 1, 0, 5, 0), (2, 1, -1, -100, -20, 0)]
    got = {float(r["cap"]): tuple(r[3:]) for r in promotions.discount_cap_scenarios(spark, chain(receipts, lines)).collect()}
    assert got[0.10] == (75, 2, -10, 10, None)
    assert got[0.20] == (75, 1, 70, 10, pytest.approx(10 / 80)) and len(got) == 5


def test_promotions_are_compared_with_the_week_before(spark, chain):
    days = {1: "2026-01-01", 2: "2026-01-08", 3: "2026-01-09", 4: "2026-01-11", 5: "2026-01-30"}
    lines = [(1, 1, 2, 20, 0, 1), (2, 1, 1, 12, 1, 0), (3, 1, 3, 30, 3, 0), (4, 1, 1, 10, 1, 0), (5, 1, 1, 10, 5, 0)]
    folder = chain([(i, 1, None, d) for i, d in days.items()], lines)
    got = {r["start_date"].day: tuple(r[3:]) for r in promotions.promotion_price_check(spark, folder).collect()}
    assert got == {
        8: (dt.date(2026, 1, 9), 4, 4, 9, 10, True),
        11: (dt.date(2026, 1, 11), 1, 1, 9, 9, False),
        30: (dt.date(2026, 1, 30), 1, 5, 5, None, None),
    }


def test_baskets_with_and_without_a_promotion(spark, chain):
    receipts = [(i, 1, None, "2026-01-05") for i in (1, 2, 3)]
    lines = [(1, 1, 1, 10, 1, 0), (1, 1, 1, 10, 0, 0), (1, 2, 1, 30, 0, 0), (2, 1, 1, 10, 2, 0), (3, 1, 1, 10, 0, 0), (3, 3, 1, 7, 0, 0)]
    got = {r["product_id"]: tuple(r[1:]) for r in promotions.promo_basket_value(spark, chain(receipts, lines)).collect()}
    assert got[1] == (2, 1, 15.0, 7.0, 0.5, 0.0) and got[2] == (0, 1, None, 19.0, None, 0.0)


def test_excess_discounts_of_a_month_add_up_to_nothing(spark, chain):
    receipts = [(1, 1, None, "2026-01-05"), (2, 2, None, "2026-01-06"), (3, 2, 5, "2026-01-06")]
    lines = [(1, 1, 1, 100, 10, 0), (2, 1, 1, 300, 10, 0), (3, 1, 1, 50, 5, 0), (1, 2, 1, 0, 0, 0)]
    got = {r["store_id"]: tuple(r[2:]) for r in promotions.mix_adjusted_store_discount(spark, chain(receipts, lines)).collect()}
    assert got == {1: (100, 10, 5.0, 5.0, 2.0), 2: (350, 15, 20.0, -5.0, 0.75)}


def test_customers_move_to_a_new_store(spark, chain):
    stores = ["1,A,East,X,2020-01-01", "2,B,East,X,2026-02-01", "3,C,East,X,2026-05-05"]
    receipts = [(1, 1, 7, "2026-01-04"), (2, 1, 7, "2026-01-03"), (3, 2, 7, "2026-02-01"), (4, 1, 7, "2026-02-28"), (5, 1, 8, "2026-01-31"),
                (6, 2, 8, "2026-03-01"), (7, 1, None, "2026-02-02"), (8, 3, 7, "2026-05-06")]
    lines = [(i, 1, 1, 2**i, 0, 0) for i in range(1, 9)]
    row, = openings.new_store_customer_shift(spark, chain(receipts, lines, stores)).collect()
    assert tuple(row) == (2, 1, 1, 2, 16, 8, 2 + 32, 16 + 128)


def test_every_key_of_the_star_model_has_a_row(spark, chain, scratch):
    folder = chain([(1, 9, 1, "2026-01-05"), (2, 1, None, "2026-01-05")], [(1, 1, 1, 10, 0, 0), (2, 99, 1, 5, 0, 0)], products=["1,tea ,5,1"])
    with open(f"{scratch}/dim_date.csv", "w", encoding="utf-8") as out:
        out.write("cal_date,year,month,day_of_month,weekday,is_holiday,holiday_name\n2026-01-03,2026,1,3,6,false,\n")
    report = {r["table_name"]: tuple(r)[1:] for r in star.publish_star_model(spark, folder, f"{scratch}/model").collect()}
    assert report == {
        "sales": (2, 0, None),
        "product": (2, 1, Decimal(5)),
        "member": (1, 0, 0),
        "store": (5, 1, Decimal(10)),
        "calendar": (31, 0, 0),
        "category": (3, 1, Decimal(10)),
    }
    star.publish_star_model(spark, folder, f"{scratch}/model")
    products = spark.read.parquet(f"{star.latest_model(spark, f'{scratch}/model')}/product.parquet").collect()
    assert {(r["product_id"], r["product_name"]) for r in products} == {(1, "tea"), (99, None)}
