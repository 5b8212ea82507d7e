"""Labels, split and household features on hand-worked rows and on the test tables."""

from datetime import datetime

import pytest

from tests.conftest import data_dir
from tillroll.operators import features as feat

LINE_SCHEMA = (
    "household_id long, store_id long, basket_id long, product_id long, quantity long, "
    "sales_value double, retail_disc double, coupon_disc double, coupon_match_disc double, "
    "week long, transaction_timestamp timestamp_ntz"
)


def lines_of(spark, rows):
    full = [
        (hh, 1, basket, 100, 1, sales, 0.0, 0.0, 0.0, 1, datetime.fromisoformat(ts))
        for hh, basket, sales, ts in rows
    ]
    return spark.createDataFrame(full, LINE_SCHEMA)


# Made-up lines for the test: five households whose days, trends and gaps are worked by hand.
HAND_LINES = [
    (1, 10, 10.00, "2017-10-08 12:00"),
    (1, 11, 5.00, "2017-11-05 12:00"),
    (1, 11, 10.00, "2017-11-05 12:00"),
    (1, 12, 7.00, "2017-12-31 12:00"),
    (2, 20, 8.00, "2017-10-20 09:00"),
    (3, 30, 4.00, "2017-12-10 13:00"),
    (4, 40, 6.00, "2017-12-10 12:00"),
    (5, 50, 0.00, "2017-10-20 09:00"),
    (5, 51, 3.00, "2017-11-20 09:00"),
    (5, 52, 9.00, "2017-12-03 12:00"),
]


@pytest.fixture
def hand(spark):
    return lines_of(spark, HAND_LINES)


def test_labels_count_whole_days(hand):
    got = {r.household_id: (r.days_since_last_purchase, r.churn) for r in feat.churn_labels(hand).collect()}
    assert got == {1: (0, 0), 2: (72, 1), 3: (20, 0), 4: (21, 1), 5: (28, 1)}


def test_spend_features(hand):
    got = {r.household_id: r for r in feat.household_spend_features(hand).collect()}
    assert got[1].total_spend == 32.0 and got[1].transaction_frequency == 4
    assert got[1].average_basket_size == pytest.approx(32 / 3)
    assert got[5].average_basket_size == pytest.approx(4.0)


def test_trends(hand):
    got = {r.household_id: r for r in feat.spend_visit_trends(hand).collect()}
    assert set(got) == {1, 2, 5}
    assert got[1].spend_trend == pytest.approx(0.5) and got[1].visit_trend == pytest.approx(1.0)
    assert got[2].spend_trend == 0 and got[2].visit_trend == 0
    assert got[5].spend_trend == 0 and got[5].visit_trend == 0


def test_split_sizes_and_stability(spark, hand):
    split = {r.household_id: r.split for r in feat.household_split(hand).collect()}
    assert sorted(split.values()).count("train") == 3
    assert sorted(split.values()).count("valid") == 1
    lines = spark.read.parquet(data_dir("sf0.01") + "/transaction_lines.parquet")
    a = feat.household_split(lines).orderBy("household_id").collect()
    b = feat.household_split(lines.repartition(13)).orderBy("household_id").collect()
    assert a == b
    n = len(a)
    n_train = (7 * n) // 10
    assert sum(r.split == "train" for r in a) == n_train
    assert sum(r.split == "valid" for r in a) == (n - n_train) // 2
    assert sorted(r.position for r in a) == list(range(1, n + 1))


def test_split_order_is_md5(spark):
    lines = spark.read.parquet(data_dir("sf0.001") + "/transaction_lines.parquet")
    import hashlib

    ids = sorted({r.household_id for r in lines.select("household_id").collect()})
    order = sorted(ids, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    got = {r.household_id: r.position for r in feat.household_split(lines).collect()}
    assert [got[i] for i in order] == list(range(1, len(ids) + 1))


def test_log_features_null_at_minus_one(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0)], "household_id long, x double")
    got = {r.household_id: r.log_x for r in feat.log_features(df, ["x"]).collect()}
    assert got[1] is None and got[2] == 0.0


def test_trip_gaps_use_calendar_days(spark, hand):
    from tillroll.operators import traffic

    gaps = traffic.trip_gaps(traffic.shopping_trips(hand)).collect()
    got = sorted((r.household_id, r.days_since_last_trip) for r in gaps)
    assert got == [(1, 28), (1, 56), (5, 13), (5, 31)]


def test_same_day_trips_have_zero_gaps(spark):
    from tillroll.operators import traffic

    # Made-up trips for the test: a basket crossing midnight and two more baskets that day.
    rows = [
        (7, 3, 1.0, "2017-05-01 23:50"),
        (7, 3, 1.0, "2017-05-02 00:10"),
        (7, 1, 1.0, "2017-05-02 09:00"),
        (7, 2, 1.0, "2017-05-02 18:00"),
        (7, 4, 1.0, "2017-05-05 08:00"),
    ]
    gaps = traffic.trip_gaps(traffic.shopping_trips(lines_of(spark, rows))).collect()
    got = sorted((str(r.trip_date), r.basket_id, r.days_since_last_trip) for r in gaps)
    assert got == [
        ("2017-05-02", 1, 1),
        ("2017-05-02", 2, 0),
        ("2017-05-02", 3, 0),
        ("2017-05-05", 4, 3),
    ]
