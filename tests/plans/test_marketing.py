"""Tests for web and influencer jobs: settings, side outputs and approximate counts."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.influencers import returns
from tallyworks.plans.influencers.jobs import influencer_roi_ranking
from tallyworks.plans.web import jobs
from tallyworks.plans.web.events import CART_ADD, PAGE_VIEW, PURCHASE
from tallyworks.plans.web.visits import Campaign
from tests.helpers import read_csv_output, values, write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    """Return a data directory with one visit that spans midnight and has every event duplicated."""
    steps = [(PAGE_VIEW, product) for product in (2, 2, 1)] + [
        (CART_ADD, product) for product in (2, 1, 2)
    ]
    events = [
        {
            "visit_id": "v",
            "sequence_number": 31 * index,
            "event_time": (
                datetime(2020, 5, 1, 23, 59)
                if index == 0
                else datetime(2020, 5, 2, 0, index)
            ),
            "event_type": event_type,
            "product_id": product,
            "page_name": {1: "Crab", 2: "Tuna"}.get(product),
        }
        for index, (event_type, product) in enumerate([*steps, (PURCHASE, None)])
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"), {"web_events": events[::-1] * 2}
    )


def test_visit_is_attributed_to_campaign_by_start_time(spark, shop):
    campaigns = [
        Campaign("After", date(2020, 5, 2), date(2020, 5, 9)),
        Campaign("Spring", date(2020, 4, 1), date(2020, 5, 1)),
    ]
    jobs.web_visit_summary(spark, shop, campaigns=campaigns)
    summary_df = spark.table("web_visit_summary")
    assert values(summary_df, "campaign", "page_views", "cart_products") == [
        ("Spring", 3, "Tuna, Crab, Tuna")
    ]


def test_funnel_and_traffic_jobs_write_top_n_tables(spark, shop):
    jobs.web_product_funnel(spark, shop)
    assert values(spark.table("web_most_purchased"), "place", "product_id") == [
        (1, 1),
        (2, 2),
    ]
    assert tuple(spark.table("web_mean_conversion").first()) == (100.0, 75.0, 75.0)
    jobs.web_traffic_metrics(spark, shop)
    assert values(spark.table("web_top_pages"), "place", "page_name", "page_views") == [
        (1, "Tuna", 2),
        (2, "Crab", 1),
    ]


def test_audience_estimates_are_close_to_exact_counts(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.1"), awkward_dir):
        views = defaultdict(list)
        for row in pq.read_table(
            f"{data_dir}/web_events.parquet", filters=[("event_type", "=", 1)]
        ).to_pylist():
            views[row["event_time"].date().replace(day=1), row["page_name"]].append(row)
        exact = {
            key: tuple(
                len({row[column] for row in rows} - {None})
                for column in ("visit_id", "cookie_id", "user_id")
            )
            for key, rows in views.items()
        }
        estimated = {
            row[:2]: row[2:]
            for row in jobs.approx_page_audience(spark, data_dir).collect()
        }
        assert estimated.keys() == exact.keys()
        assert all(
            estimated[key] == pytest.approx(exact[key], rel=0.03) for key in exact
        )


def test_marketing_ratios_match_known_values(spark):
    totals_df = spark.createDataFrame(
        [(1_363_662, 3_452_181, 58_988, 857, Decimal("10355.75"), Decimal("86466.45"))],
        "reach long, impressions long, ad_clicks long, conversions long, spend decimal(22,2), revenue decimal(22,2)",
    )
    ratios = returns.with_ratios(totals_df).drop(*totals_df.columns).first()
    assert [round(ratio, 2) for ratio in ratios] == [
        4.33,
        1.45,
        12.08,
        8.35,
        3.0,
        63.41,
        735.0,
    ]


def test_influencer_ranking_writes_sorted_metrics_and_shortlist(spark, tmp_path):
    deals = {
        "unpaid": (0, 5),
        "lost": (2000, 1599),
        "edge": (2000, 3599),
        "tied": (10, 18),
        "fair": (10, 8),
    }
    events = [
        {
            "visit_id": name,
            "referrer": {"influencer_id": name},
            "cost_usd": Decimal(cost),
            "revenue_usd": Decimal(revenue),
        }
        for name, (cost, revenue) in deals.items()
    ]
    influencer_roi_ranking(
        spark, write_tables(tmp_path / "data", {"web_events": events}), str(tmp_path)
    )

    def read_output(name: str, *columns: str) -> list[str]:
        return [
            " ".join(map(record.get, columns))
            for record in read_csv_output(tmp_path / f"influencer_{name}.csv")
        ]

    ranking = read_output(
        "metrics", "influencer_id", "roi_rank", "roi_pct", "recommendation"
    )
    assert ranking[:4] == [
        "edge 1 80.0 SCALE",
        "tied 1 80.0 SCALE",
        "fair 3 -20.0 OPTIMIZE",
        "lost 4 -20.1 DROP",
    ]
    assert [line.strip() for line in ranking[4:]] == ["unpaid"]
    assert "SCALE 2" in read_output("recommendations", "recommendation", "influencers")
    shortlist = sorted(read_output("shortlist", "shortlist", "place", "influencer_id"))
    assert shortlist == ["best 1 edge", "best 2 tied", "worst 1 lost", "worst 2 fair"]
