"""Test column expressions against hand-computed expected values."""

import datetime

import pytest
from pyspark.sql import functions as F

from rentmill.functions import clock, display, text
from rentmill.functions.markup import extract_page_title
from tests.support.tables import session_settings

# Synthetic addresses in real municipalities.
ADDRESSES = {
    "宮城県仙台市青葉区一番町３丁目７－１": "宮城県|仙台市|青葉区|1番町|3-7-1|",
    "太宰府市宰府4": "|太宰府市||宰府|4|",
    "札幌市北一条西2": "|札幌市||北1条西|2|",
    "札幌市北1条西2": "|札幌市||北1条西|2|",
    "横浜市ｾﾝﾀｰ北1ｰ2": "|横浜市||センター北|1-2|",
    "横浜市ﾎﾟｰﾄｻｲﾄﾞ": "|横浜市||ポートサイド||",
    "〒100-0013 東京都千代田区霞ヶ関二丁目1番2号": "東京都|千代田区||霞ケ関|2-1-2|",
    "東京都港区麻布十番一丁目": "東京都|港区||麻布十番|1|",
    "東京都新宿区市谷田町1ー2 青葉ハイツ101": "東京都|新宿区||市谷田町|1-2|青葉ハイツ101",
    "東京都東村山市本町4": "東京都|東村山市||本町|4|",
    "東京都八丈町大賀郷": "東京都|八丈町||大賀郷||",
    "北海道札幌市中央区北12条西二十三丁目": "北海道|札幌市|中央区|北12条西|23|",
    "京都府京都市中京区寺町": "京都府|京都市|中京区|寺町||",
    "三重県四日市市諏訪町1番地の5": "三重県|四日市市||諏訪町|1-5|",
    "千葉県市川市八幡01-02": "千葉県|市川市||八幡|1-2|",
    "福島県郡山市朝日町": "福島県|郡山市||朝日町||",
    "埼玉県入間郡三芳町大字藤久保千百五番地": "埼玉県|入間郡三芳町||藤久保|1105|",
    "横浜市西区みなとみらい2": "|横浜市|西区|みなとみらい|2|",
    "": "|||||",
}


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_dates_and_timestamps_are_utc_in_any_session_timezone(spark, zone):
    timestamps = ["1969-12-31T23:59:59", "2025-03-09T02:30:00", "2025-11-02T09:30:00"]
    timestamps.append("2040-01-01T23:00:00")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.range(1).select(F.explode(F.lit(timestamps)).alias("moment"))
        ts_col = F.concat("moment", F.lit(".999999Z")).cast("timestamp")
        result_df = df.select(
            clock.format_crawl_ts(ts_col), clock.utc_date(ts_col).cast("string")
        )
        assert result_df.collect() == [(f"{ts}+00:00Z", ts[:10]) for ts in timestamps]


def test_nearest_station_is_first_with_shortest_walk(spark):
    routes = [
        "東線/遠駅 バス1分 (バス停)角 歩1分",
        None,
        "東線/乙駅 歩７分",
        "西線/甲駅 歩7分",
        "西線/乙駅 歩9分",
    ]
    summary_fns = (display.walk_minutes, display.nearest_station, display.station_names)
    df = spark.createDataFrame(
        [(routes,), (routes[:2],), ([],)], "stations array<string>"
    )
    assert [
        tuple(row) for row in df.select(*(f("stations") for f in summary_fns)).collect()
    ] == [
        (7, "乙駅", ["遠駅", "乙駅", "甲駅"]),
        (None, None, ["遠駅"]),
        (None, None, []),
    ]


def test_extract_page_title_handles_invalid_utf8(spark):
    # Synthetic bytes, deliberately corrupted.
    body = F.lit(b"<title>a\xffb</title>").cast("string")
    assert spark.range(1).select(extract_page_title(body)).first()[0] == "a�b"
