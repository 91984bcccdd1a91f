"""Column rules: dates, amounts, ids, header names."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from exportsync.functions.amounts import default_amount, locale_amount
from exportsync.functions.dates import iso_timestamp, standardize_timestamp
from exportsync.functions.ids import natural_key, row_fingerprint, sha1_hex
from exportsync.functions.text import normalize_name, strip


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_accepted(spark):
    cases = {
        "31/08/2024 13:00": datetime(2024, 8, 31, 13, 0),
        "31-08-2024 13:00": datetime(2024, 8, 31, 13, 0),
        "31/08/2024    13:00": datetime(2024, 8, 31, 13, 0),
        "1/2/2024 3:5": datetime(2024, 2, 1, 3, 5),
        "2024-08-31 13:00:59": datetime(2024, 8, 31, 13, 0, 59),
        "2024-8-1 13:00": datetime(2024, 8, 1, 13, 0),
        "2024-08-31": datetime(2024, 8, 31),
        "31-08-2024": datetime(2024, 8, 31),
        "\t31/08/2024 ": datetime(2024, 8, 31),
        "03/04/2024": datetime(2024, 4, 3),
        "29/02/2024": datetime(2024, 2, 29),
    }
    got = one_col(spark, list(cases), standardize_timestamp)
    assert got == list(cases.values())


def test_dates_rejected(spark):
    bad = ["", "-", "31/02/2024", "29/02/2023", "08/31/2024", "31/08/24",
           "2024-08-31T13:00:00", "31/08/2024 13:00:00", "31/08/2024 24:00", None, "junk"]
    assert one_col(spark, bad, standardize_timestamp) == [None] * len(bad)


def test_iso_timestamps(spark):
    got = one_col(spark, ["2024-08-31T13:00:00", "2024-08-31T13:00:00Z",
                          "2024-08-31T15:00:00+02:00", "2024-08-31T13:00", "nope"], iso_timestamp)
    assert got[:4] == [datetime(2024, 8, 31, 13, 0)] * 4
    assert got[4] is None


def test_amounts(spark):
    texts = ["45000", "12.500", "$12.500", "1.234.567", "$-1.020", "", "-"]
    default = one_col(spark, texts, default_amount)
    locale = one_col(spark, texts, locale_amount)
    assert default == [Decimal(45000), Decimal("12.5"), None, None, None, None, None]
    assert locale == [Decimal(45000), Decimal(12500), Decimal(12500), Decimal(1234567),
                      Decimal(-1020), None, None]


def test_id_recipes(spark):
    # Made-up contact details, invented for the test.
    row = spark.createDataFrame([("ana@example.com", "Ana Rojas", "+56900000001",
                                  "31/08/2024 13:00", "Tour 2")],
                                "email string, name string, phone string, date string, svc string")
    c = F.col
    out = row.select(
        natural_key([c("email"), c("name"), c("phone")]).alias("m2"),
        natural_key([c("email")]).alias("m3"),
        natural_key([c("email"), c("date"), c("svc")]).alias("m5"),
        natural_key([c("email"), F.lit("None"), c("svc")]).alias("c4"),
        sha1_hex([c("email"), F.lit("24/10/2025 10:00:00")], sep="||").alias("c5"),
        sha1_hex([c("email"), F.lit(None).cast("string")], sep="||").alias("c5_bare"),
        sha1_hex([F.lit(None).cast("string"), F.lit(None).cast("string")], sep="||").alias("c5_blank"),
        row_fingerprint(F.create_map(F.lit("servicio"), c("svc"), F.lit("correo"), c("email")))
        .alias("c6"),
    ).first()
    assert out.m2 == "8111d96748fd90b5"
    assert out.m3 == "36324b2c364c4848"
    assert out.m5 == "f77a762a30ba8ea2"
    assert out.c4 == "d50a58adbfc82b10"
    assert out.c5 == "5b84ee006538938ab48011a2ed618ed975bf5fc8"
    assert out.c5_bare == "02b572dde7f7554ffb6354d97281d65a90ec82db"
    assert out.c5_blank == "c65f37b2cb1ae26c89e9b4f26e2ca9e9cde4ae5b"
    assert out.c6 == "f2793845c0fa8674d66854a83d2d5e59a433451d"


def test_fingerprint_ignores_column_order_and_sorts_by_key(spark):
    df = spark.createDataFrame([(1,)], "x int")
    a = F.create_map(F.lit("a"), F.lit("1"), F.lit("a1"), F.lit(" 2 "), F.lit("b"), F.lit(None))
    b = F.create_map(F.lit("b"), F.lit(None), F.lit("a1"), F.lit("2"), F.lit("a"), F.lit("1"))
    r = df.select(row_fingerprint(a).alias("a"), row_fingerprint(b).alias("b")).first()
    import hashlib
    assert r.a == r.b == hashlib.sha1(b"a=1|a1=2|b=None").hexdigest()


def test_header_names(spark):
    got = one_col(spark, [" Customer Email ", "E-mail", "Origen.campaña", "PHONE"], normalize_name)
    assert got == ["customer_email", "e-mail", "origen.campaña", "phone"]
    got = one_col(spark, ["E-mail"], lambda c: normalize_name(c, hyphen_to_underscore=True))
    assert got == ["e_mail"]
    assert one_col(spark, ["  x \t"], strip) == ["x"]
