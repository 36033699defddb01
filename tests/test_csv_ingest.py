"""CSV loading: exact round trip of awkward text, reject quarantine, error budget, fallback."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tidemart.plans import pipeline
from tidemart.sources.lake import Lake

ITEMS_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"


def _write(folder: str, name: str, text: str, newline: str = "\n") -> str:
    path = os.path.join(folder, name)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline) if newline != "\n" else text)
    return path


REVIEWS_HEADER = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
)


def test_staging_layer_is_published_whole(spark, scratch):
    path = _write(scratch, "shop_sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001,c,SP\n")
    lake = Lake(spark, f"{scratch}/lake")
    counts = pipeline.load_staging(lake, {"shop_sellers": path})
    assert [tuple(r) for r in counts.collect()] == [("shop_sellers", 1, 0)]
    assert lake.table("staging", "shop_sellers").collect()[0]["seller_zip_code_prefix"] == "01001"
