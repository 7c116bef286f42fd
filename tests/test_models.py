"""Test models for holdout performance, data leakage and reusability."""

import math

import numpy as np
import pandas as pd
import pytest

from rentmill.models import block_risk, quick_let
from rentmill.settings import DEFAULT_SITE
from rentmill.sources.inputs import read_table
from tests.support.made_up import BLOCKED_PAGE, EMPTY_PAGE, make_fetch, make_listing
from tests.support.naive_jobs import attempts, group_by, select_columns
from tests.support.tables import assert_same_rows, collect_rows


def assign_split(row: dict) -> str:
    return "test" if row["url_key"][0] in "012" else "train"


def roc_auc(predictions: pd.DataFrame, label_col: str) -> float:
    assert predictions["probability"].between(0, 1).all()
    test_df = predictions[predictions["split"] == "test"]
    ranks = test_df["probability"].rank()[test_df[label_col].astype(bool)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(test_df) - len(ranks))


def test_quick_let_features_do_not_leak_future_data(spark, make):
    def build_features(rows: list[dict]) -> list[dict]:
        examples_df = quick_let.examples(
            read_table(spark, make(listings=rows).path, "listings")
        )
        return collect_rows(
            examples_df.orderBy("first_seen").drop("split", "label").limit(1)
        )

    past_rows = [make_listing(1, 0), make_listing(2, 1, monthly_rent="9万円")]
    future_rows = [
        make_listing(2, 2, monthly_rent="3万円"),
        make_listing(3, 2, monthly_rent="50万円"),
        make_listing(1, 9),
    ]
    assert_same_rows(build_features(past_rows + future_rows), build_features(past_rows))


def test_block_features_do_not_leak_current_or_future_labels(spark, make):
    def build_features(*bodies: str) -> list[dict]:
        statuses = {BLOCKED_PAGE: 503, EMPTY_PAGE: 200}
        fetches = [
            make_fetch(seq, html, status=statuses[html])
            for seq, html in enumerate(bodies)
        ]
        fetches_df = read_table(spark, make(fetches=fetches).path, "fetches")
        examples_df = block_risk.build_examples(fetches_df, DEFAULT_SITE)
        return collect_rows(examples_df.where("fetch_seq < 2").drop("label"))

    assert_same_rows(
        build_features(BLOCKED_PAGE, EMPTY_PAGE),
        build_features(BLOCKED_PAGE, BLOCKED_PAGE, BLOCKED_PAGE),
    )
