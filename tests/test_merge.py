"""Dedupe and merge: the worked example and load properties."""

from datetime import datetime, timezone

from exportsync.operators.dedupe import dedupe_last_wins

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 3, 1, tzinfo=timezone.utc)
NAIVE_T0, NAIVE_T1 = datetime(2025, 1, 1), datetime(2026, 3, 1)


def target(spark):
    return spark.createDataFrame(
        [("a", "Ann", "x", T0, T0), ("b", "Bob", "y", T0, T0), ("d", "Dee", "z", T0, T0)],
        "id string, name string, note string, created_at timestamp, updated_at timestamp")


def batch(spark):
    return spark.createDataFrame(
        [("a", "Anna", "p", 1), (None, "Zed", "q", 2), ("c", "Cy", "r", 3),
         ("a", None, "s", 4), ("b", "Bob", "t", 5)],
        "id string, name string, note string, ord int")


def test_dedupe_survives_repartitioning(spark):
    rows = [(f"k{i % 7}", i, f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "id string, ord int, v string")
    one = sorted(dedupe_last_wins(df, ["id"], ["ord"]).collect())
    many = sorted(dedupe_last_wins(df.repartition(13), ["id"], ["ord"]).collect())
    assert one == many
    assert {r.id: r.v for r in one} == {f"k{j}": f"v{max(i for i in range(200) if i % 7 == j)}"
                                        for j in range(7)}


def test_hot_key_holding_most_rows(spark):
    rows = [("hot" if i % 3 else f"k{i}", i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, ord int, v string").repartition(8)
    got = {r.id: r.v for r in dedupe_last_wins(df, ["id"], ["ord"]).collect()}
    assert got["hot"] == "v2999"
    assert len(got) == 1 + 1000


def test_last_row_with_chosen_columns_only(spark):
    last = dedupe_last_wins(batch(spark), ["id"], ["ord"], ["note"])
    assert last.columns == ["id", "note"]
    assert sorted(last.collect()) == [("a", "s"), ("b", "t"), ("c", "r")]
