"""Small generic operators on made-up rows."""

from __future__ import annotations

from clicksift.operators import beacons as B
from clicksift.operators import relational as R
from clicksift.sources.catalog import insert_table, table_sql


def _events(spark, lines):
    df = spark.createDataFrame([(f"f{i}", x) for i, x in enumerate(lines)], "file_name string, line string")
    return B.good_events(B.parse_beacons(df))


def test_filter_and_widen(spark):
    # Made-up beacon lines.
    ev = _events(spark, ["1.2.3.4^A1^A/b.gif?en=e_sx&bc_person=a&c_id=1",
                         "1.2.3.4^A1^A/b.gif?en=e_pv&bc_person=null&c_id=2",
                         "1.2.3.4^A1^A/b.gif?en=e_sx&c_id=3"])
    kept = B.filter_events(ev, has_keys=["bc_person"], equals={"en": "e_sx"})
    assert [r["params"]["c_id"] for r in kept.collect()] == ["1"]
    wide = B.widen_events(ev, {"event": "en", "person": "bc_person"}, default="-", keep_params=False)
    assert sorted((r["event"], r["person"]) for r in wide.collect()) == [("e_pv", "-"), ("e_sx", "-"), ("e_sx", "a")]


def test_label_events(spark):
    # Made-up beacon lines and event kinds.
    ev = _events(spark, ["1.2.3.4^A1^A/b.gif?en=e_la", "1.2.3.4^A1^A/b.gif?en=zz", "1.2.3.4^A1^A/b.gif?x=1"])
    kinds = spark.createDataFrame([(1, "e_la", "launch")], "kind_id long, alias string, kind_name string")
    got = {r["params"].get("en"): r["kind_id"] for r in B.label_events(ev, kinds).collect()}
    assert got == {"e_la": 1, "zz": None, None: None}


def test_profile_fields(spark):
    lines = spark.createDataFrame([("a\x02b\x02c",), ("",), ("x\x02\x02",)], "line string")
    got = {r["line"]: (r["fields"], r["field"]) for r in B.profile_fields(lines, "\x02", 2).collect()}
    assert got == {"a\x02b\x02c": (3, "b"), "": (0, None), "x\x02\x02": (1, None)}


def test_first_per_group_and_distinct_maps(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z")], "g string, t int, v string")
    got = {r["g"]: (r["t"], r["v"]) for r in R.first_per_group(df, ["g"], ["t"]).collect()}
    assert got == {"a": (1, "y"), "b": (2, "z")}
    m = spark.createDataFrame([({"a": "1", "b": "2"},), ({"b": "2", "a": "1"},), ({"a": "2"},)],
                              "m map<string,string>")
    assert R.distinct_rows(m).count() == 2
    # A made-up person record.
    rec = R.records_to_map(spark.createDataFrame([("ann", 30)], "name string, age int"), "name", "age")
    assert rec.first()["record"] == {"ann": 30}


def test_table_sql_and_insert(spark, tmp_path):
    # Made-up (month, user id) pairs.
    df = spark.createDataFrame([("202401", "u1"), ("202402", "u2")], "month string, user_id string")
    out = table_sql(spark, {"pairs": df}, "SELECT month, count(*) AS n FROM pairs GROUP BY month")
    assert {r["month"]: r["n"] for r in out.collect()} == {"202401": 1, "202402": 1}
    name = "monthly_pairs_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    insert_table(df.select("user_id", "month"), name, ["month"])
    insert_table(df.select("user_id", "month"), name, ["month"])
    assert spark.table(name).count() == 2
    spark.sql(f"DROP TABLE IF EXISTS {name}")
