"""Golden cases for the column expressions, including odd inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staydesk.functions import jsonfields, money
from staydesk.functions.cleansing import convert_temperature
from staydesk.functions.text import email_parts, sentence_case, space_tokens


def test_email_parts(spark):
    # An address is valid if it splits at @ into exactly two parts, where empty parts at the end don't count.
    cases = {
        "one@two": ("one", "two", True), "@b": ("", "b", True), "a@b@": ("a", "b", True), "a@\n": ("a", "\n", True),
        "none": (None, None, False), "a@": (None, None, False), "a@b@c": (None, None, False), "": (None, None, False), "@@": (None, None, False),
        None: (None, None, None),
    }
    df = spark.createDataFrame([(r,) for r in cases], "email string")
    p = email_parts(F.col("email"))
    for r in df.select("email", *[p[k].alias(k) for k in ("user", "domain", "valid", "rebuilt")]).collect():
        user, domain, valid = cases[r.email]
        assert r.valid == valid and (not valid or (r.user, r.domain, r.rebuilt) == (user, domain, f"{user}@{domain}")), r


def test_sentence_case(spark):
    rows = [" LaTE cheCK-out ", "", "   ", None, "\tÉCOLE normale\n", "x"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(sentence_case(F.col("t"))).collect()]
    assert got == ["Late check-out", "", "", None, "École normale", "X"]


def test_space_tokens_follow_jvm_split(spark):
    rows = ["rooms are ready", "", "   ", " a", "a  b", "a ", None]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(space_tokens(F.col("t"))).collect()]
    assert got == [["rooms", "are", "ready"], [""], [], ["", "a"], ["a", "", "b"], ["a"], None]


def test_money_rules(spark):
    df = spark.createDataFrame([(Decimal("500.00"),), (Decimal("50.00"),), (Decimal("1000.00"),)], "a decimal(38,2)")
    pay = [r[0] for r in df.select(F.col("a") + money.payment_fee(F.col("a"))).collect()]
    assert pay == [Decimal("510.0000"), Decimal("52.0000"), Decimal("1020.0000")]
    ref = [r[0] for r in df.select(F.col("a") + money.refund_fee(F.col("a"))).collect()]
    assert ref[2] == Decimal("1030.0000")
    s = spark.createDataFrame([(Decimal("15.42"),), (Decimal("5.04"),), (Decimal("-0.125"),)], "x decimal(38,3)")
    got = [r[0] for r in s.select(money.cash_round(F.col("x"), Decimal("0.05"))).collect()]
    # -0.125 is -2.5 steps: halves go up, to -2 steps
    assert got == [Decimal("15.40"), Decimal("5.05"), Decimal("-0.10")]
    t = spark.createDataFrame([("gold",), ("silver",), ("bronze",), ("gold residence",)], "tier string")
    rates = [r[0] for r in t.select(money.tier_rate(F.col("tier"))).collect()]
    assert rates == [Decimal("0.20"), Decimal("0.10"), Decimal("0.00"), Decimal("0.00")]


def test_temperature_conversion(spark):
    df = spark.createDataFrame([(0.0, "C"), (212.0, "F"), (50.0, "X"), (100.0, "c"), (0.0, " C")], "v double, s string")
    got = [r[0] for r in df.select(convert_temperature(F.col("v"), F.col("s"))).collect()]
    assert got == [32.0, 100.0, 50.0, 212.0, 0.0]


def test_text_behind_a_json_value_makes_it_invalid(spark):
    texts = ['{"a": 1}', ' {"a": 1} \n', '{"a": 1} xyz', '{"a": 1}}', '{"a": 1}, {"a": 2}', '{"a": 1}] x', '{"a": 1}, "b": 2', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(jsonfields.is_object(jsonfields.parse(F.col("t")))).collect()]
    assert got == [True, True] + [False] * 7
