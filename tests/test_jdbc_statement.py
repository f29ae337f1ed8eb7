"""Text of the JDBC merge statements (no database is started)."""

from __future__ import annotations

import pytest

from clicksift.sinks.jdbc import upsert_statement


def test_mysql_statement():
    sql = upsert_statement("region_report", "region_report_staging",
                           ["day", "country", "province", "amt"], ["day", "country", "province"])
    assert sql == ("INSERT INTO region_report (day, country, province, amt) SELECT day, country, province, amt "
                   "FROM region_report_staging ON DUPLICATE KEY UPDATE amt = VALUES(amt)")


def test_ansi_merge_statement():
    sql = upsert_statement("t1", "s1", ["k", "v"], ["k"], dialect="ansi")
    assert sql == ("MERGE INTO t1 t USING s1 s ON (t.k = s.k) WHEN MATCHED THEN UPDATE SET v = s.v "
                   "WHEN NOT MATCHED THEN INSERT (k, v) VALUES (s.k, s.v)")
    with pytest.raises(ValueError):
        upsert_statement("t1", "s1", ["k"], ["k"], dialect="other")
