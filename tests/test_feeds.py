"""Published text feeds. All lines are made up for the tests, some of them broken."""

from __future__ import annotations

import gzip
import os

import pytest

from zipcast.plans.published import ingest_feeds
from zipcast.sources.feeds import land_feed, landed_name


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    opened = gzip.open if name.endswith(".gz") else open
    with opened(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as file:
        file.write(text)


def test_columns_go_by_the_header_of_each_file(spark, scratch_dir):
    folder = f"{scratch_dir}/feed"
    write(folder, "a.csv", 'RegionID,RegionName,City,2020-01-31\n1,501,"Up, ""x""\n town",10.5\ncut\n2,502,,\n3,503,"",oops\n')
    write(folder, "b.csv", "2020-02-29,2020-01-31,City,RegionName,RegionID\r\n7,8,B,504,4\r\n1,2,3\r\n1,2,3,4,5,6\r\n")
    write(folder, "empty.csv", "")
    rows, bad = land_feed(spark, folder, "home_values", scratch_dir)
    assert dict(rows.dtypes) == {"region_id": "bigint", "region_name": "string", "city": "string",
                                 "m_2020_01_31": "double", "m_2020_02_29": "double"}
    found = rows.select("region_id", "region_name", "city", "m_2020_01_31", "m_2020_02_29").orderBy("region_id").collect()
    assert [tuple(r) for r in found] == [(1, "501", 'Up, "x"\n town', 10.5, None), (2, "502", None, None, None),
                                         (3, "503", "", None, None), (4, "504", "B", 8.0, 7.0)]
    assert sorted(tuple(r) for r in bad.collect()) == [
        ("home_values", "1,2,3"), ("home_values", "1,2,3,4,5,6"), ("home_values", "cut")]


def test_published_names():
    assert [landed_name(c) for c in ("RegionID", "StateName", "City", "PERIOD_END", "2020-01-31")] == [
        "region_id", "state_name", "city", "period_end", "m_2020_01_31"]


def test_compressed_tracker_to_supply(spark, scratch_dir):
    header = "REGION_TYPE\tPROPERTY_TYPE\tREGION\tPERIOD_BEGIN\tHOMES_SOLD\tNEW_LISTINGS\tINVENTORY\tLAST_UPDATED\n"
    row = "zip code\tAll Residential\tZip Code: 75201\t2020-05-01\t{}\t\t2\t{}\n"
    write(f"{scratch_dir}/feed", "a.tsv.gz", header + row.format(5, "2020-08-01 00:00:00") + "cut\n")
    write(f"{scratch_dir}/feed", "b.tsv.gz", header + row.format(7, "2020-09-01T10:00:00.5"))
    spark.createDataFrame([("75201",)], "zcta5 string").write.parquet(f"{scratch_dir}/zip_geo.parquet")
    done = ingest_feeds(spark, {"market_tracker": f"{scratch_dir}/feed"}, scratch_dir, f"{scratch_dir}/out")
    assert [tuple(r) for r in done.tables["zip_supply"].collect()] == [("75201", 2020, 5, 7.0, None, 2.0)]
    assert done.bad_lines.count() == 1


def test_a_feed_without_files_is_an_error(spark, scratch_dir):
    write(f"{scratch_dir}/feed", "empty.csv", "")
    with pytest.raises(ValueError, match="no files"):
        land_feed(spark, f"{scratch_dir}/feed", "rents", scratch_dir)
