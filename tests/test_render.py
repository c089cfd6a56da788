"""Text forms and equality of cells, including odd values and odd column names."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.render import differs, key_text, plain_double_text, ref, render_change, render_value
from feedlens.plans.reports import column_changes
from feedlens.plans.spec import TableSpec


@pytest.mark.parametrize(
    "x, text",
    [
        (4.7, "4.7"), (10.0, "10.0"), (0.5, "0.5"), (2500.0, "2500.0"), (999999.99, "999999.99"),
        (1e7, "10000000.0"), (12345678.5, "12345678.5"), (1.5e-4, "0.00015"), (-2.5e10, "-25000000000.0"),
        (1e-3, "0.001"), (-0.0, "-0.0"), (0.0, "0.0"), (1.2345e21, "1234500000000000000000.0"),
    ],
)
def test_plain_double_text(spark, x, text):
    got = spark.createDataFrame([(x,)], "x DOUBLE").select(plain_double_text("x")).first()[0]
    assert got == text


def test_non_finite_doubles_keep_spark_spelling(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x DOUBLE")
    assert [r[0] for r in df.select(plain_double_text("x")).collect()] == ["NaN", "Infinity", None]


def test_text_forms_of_other_types(spark):
    schema = (
        "d DECIMAL(18,2), r DECIMAL(10,4), day DATE, ts TIMESTAMP_NTZ, tags ARRAY<STRING>, "
        "addr STRUCT<street: STRING, city: STRING>, b BOOLEAN, i INT"
    )
    row = (
        Decimal("-141.60"), Decimal("12.5"), dt.date(2024, 2, 29), dt.datetime(2024, 3, 5, 7, 32, 16, 839000),
        ["a", None], {"street": None, "city": "X"}, True, 2020,
    )
    df = spark.createDataFrame([row], schema)
    got = df.select(*[render_value(f.name, f.dataType) for f in df.schema.fields]).first()
    assert list(got) == ["-141.60", "12.5000", "2024-02-29", "2024-03-05 07:32:16.839", "[a, null]", "{null, X}", "true", "2020"]


def test_timestamp_without_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 5, 7, 0),)], "ts TIMESTAMP_NTZ")
    assert df.select(render_value("ts", T.TimestampNTZType())).first()[0] == "2024-03-05 07:00:00"


def test_equality_rules(spark):
    df = spark.createDataFrame(
        [
            (1, 0.0, -0.0, ["a", None], ["a", None]),
            (2, float("nan"), float("nan"), ["a"], ["A"]),
            (3, None, 1.0, None, ["x"]),
            (4, 1.0, 2.0, ["a", "b"], ["b", "a"]),
        ],
        "k INT, o DOUBLE, n DOUBLE, lo ARRAY<STRING>, ln ARRAY<STRING>",
    )
    got = {
        r.k: (r.d, r.l)
        for r in df.select(
            "k",
            F.coalesce(differs("o", "n", T.DoubleType()), F.lit(False)).alias("d"),
            F.coalesce(differs("lo", "ln", T.ArrayType(T.StringType())), F.lit(False)).alias("l"),
        ).collect()
    }
    assert got == {1: (False, False), 2: (False, True), 3: (False, False), 4: (True, True)}


def test_maps_compare_by_entries(spark):
    df = spark.sql("SELECT map('a', 1, 'b', 2) AS o, map('b', 2, 'a', 1) AS n, map('a', 3) AS m")
    mt = df.schema["o"].dataType
    row = df.select(
        differs("o", "n", mt).alias("same"), differs("o", "m", mt).alias("other")
    ).first()
    assert row.same is False and row.other is True


def test_nested_map_is_rejected():
    with pytest.raises(ValueError):
        differs("o", "n", T.ArrayType(T.MapType(T.StringType(), T.IntegerType())))


def test_render_change_and_key_text(spark):
    df = spark.createDataFrame([(1, "x", 2.0, 3.0, "SKU-1 ")], "a INT, b STRING, o DOUBLE, n DOUBLE, s STRING")
    row = df.select(
        render_change("o", "n", T.DoubleType()).alias("c"),
        key_text([("s", T.StringType()), ("a", T.IntegerType())]).alias("k"),
    ).first()
    assert row.c == "2.0 -> 3.0" and row.k == "SKU-1 |1"


def test_odd_column_names(spark):
    # Names with a dot, a space and a backtick must be taken literally.
    feed = spark.createDataFrame(
        [(1, 5, 7, "update_preimage"), (1, 6, 7, "update_postimage")],
        "`k.id` INT, `the value` INT, `we``ird` INT, _change_type STRING",
    )
    spec = TableSpec.of("t", ["k.id"], ["the value", "we`ird"])
    got = column_changes(feed, spec, sysdate=None)
    assert got.columns == ["k.id", "the value", "we`ird"]
    assert [tuple(r) for r in got.collect()] == [(1, "5 -> 6", "")]
    assert ref("_old", "we`ird") == "`_old`.`we``ird`"


def python_plain(x: float) -> str:
    """Python's shortest round-trip digits of `x`, written out in plain decimal with a point."""
    digits = repr(x)
    if "e" not in digits and "E" not in digits:
        return digits if "." in digits else digits + ".0"
    from decimal import Decimal

    text = format(Decimal(digits), "f")
    return text if "." in text else text + ".0"


def test_plain_double_text_against_python_on_random_doubles(spark):
    import random
    import struct

    rng = random.Random(7)
    values = [rng.uniform(-1e6, 1e6) for _ in range(2000)]
    values += [round(rng.uniform(0, 10), 1) for _ in range(500)]
    values += [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(2000)]
    # Doubles from random bit patterns, keeping the finite ones.
    for _ in range(2000):
        v = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if v == v and abs(v) != float("inf") and 1e-300 < abs(v) < 1e300:
            values.append(v)
    values += [0.1 + 0.2, 1 / 3, 2 / 3, 1e22, 1e23, 5e-324 * 1e10, 123456789012345.6, 0.000123]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, x DOUBLE")
    got = {r.i: r.t for r in df.select("i", plain_double_text("x").alias("t")).collect()}

    def significant(text: str) -> int:
        return len(text.replace("-", "").replace(".", "").strip("0"))

    # The text must read back as the same double, with as few significant
    # digits as Python's shortest form. Where two strings of 17 digits both
    # read back as the value, either is accepted.
    wrong = [
        (v, got[i], python_plain(v))
        for i, v in enumerate(values)
        if float(got[i]) != v or significant(got[i]) != significant(python_plain(v))
        or ("." not in got[i]) or ("e" in got[i].lower())
    ]
    assert not wrong, wrong[:5]
    same = sum(got[i] == python_plain(v) for i, v in enumerate(values))
    assert same >= len(values) - 5
