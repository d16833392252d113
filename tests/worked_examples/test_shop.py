"""Worked examples for the shop jobs.

Covers four referral visits, two products with the same name, a malformed classifier response,
and tickets from the support and moderation desks.
"""

import pytest

from tallyworks.sources.schemas import (
    LINEITEM,
    PART,
    PRODUCT_REVIEWS,
    SUPPORT_TICKETS,
    WEB_EVENTS,
)
from tests.helpers import write_tables
from tests.worked_examples.examples import Example, parametrize_examples, make_rows

REFERRERS = {
    "v1": ("i1", "X", "Small"),
    "v2": ("i2", "X", "Zeta"),
    "v3": ("i3", "W", None),
    "v4": ("i4", "V", "Small"),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    events = make_rows(
        WEB_EVENTS,
        "visit_id sequence_number user_id event_type cost_usd revenue_usd",
        *[
            ("v1", 1, 1, 4, "100", None),
            ("v1", 2, 1, 5, None, None),
            ("v1", 3, 1, 3, None, "200"),
        ]
        * 2,
        ("v2", 1, 2, 4, "100", None),
        *[("v3", 1, 3, 4, "10", None), ("v3", 2, 3, 3, None, "10")],
        ("v4", 1, 4, 3, None, "21"),
        cookie_id="c",
        event_time="2020-01-14 23:00",
    )
    tickets = make_rows(
        SUPPORT_TICKETS,
        "desk opened_on resolution_hours",
        *[
            ("support", "2026-01-04", "8"),
            ("support", "2026-01-19", "8.01"),
            ("support", "2026-01-25", None),
        ],
        *[
            ("moderation", "2026-02-08", "9"),
            ("moderation", "2026-02-04", "1"),
            ("moderation", "2026-02-04", None),
        ],
        ("moderation", "2026-02-09", "8"),
        sla_target_hours=8,
    )
    reviews = make_rows(
        PRODUCT_REVIEWS,
        "review_id product sentiment_label classifier_reply",
        (
            1,
            "Rose Lip Serum",
            "positive",
            "Sure!\n1|positive|other\n#2 | NEGATIVE | Pricing",
        ),
        (
            2,
            "Rose Lip Serum",
            None,
            "id|sentiment|theme\n1|negative|delivery\n3|positive",
        ),
        (3, "Tulip", None, None),
        (4, None, "negative", None),
    )
    tables = {
        "web_events": [
            event | {"referrer": REFERRERS[event["visit_id"]]} for event in events
        ],
        "support_tickets": tickets,
        "product_reviews": reviews,
        "part": make_rows(PART, "p_partkey", (1,), (2,), p_name="mug", p_type="home"),
        "lineitem": make_rows(
            LINEITEM,
            "l_partkey l_extendedprice l_discount",
            *[
                (1, 100.0, 0.1),
                (1, 300.0, 0.3),
                (2, 50.0, 0.0),
                (2, 70.0, None),
                (9, 5.0, 0.0),
            ],
            l_quantity=1.0,
        ),
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@parametrize_examples(
    Example(
        "influencer_roi_spread",
        [
            ("platform", "W", 1, 1, 0, 0, 0, 0, 0),
            ("platform", "X", 2, 2, -100, -50, 0, 50, 100),
            ("tier", "Star", 1, 0, None, None, None, None, None),
            ("tier", "Small", 2, 1, 100, 100, 100, 100, 100),
            ("tier", "Zeta", 3, 1, -100, -100, -100, -100, -100),
            ("tier", None, 4, 1, 0, 0, 0, 0, 0),
        ],
        settings={"tiers": ("Star", "Small")},
    ),
    Example(
        "influencer_portfolio_summary",
        [("all", "all", 4, 210, 231, 10, 0, 1, 110 / 3)],
        "dimension = 'all'",
    ),
    Example(
        "influencer_engagement_link",
        [("X", 2, 50, 50, 1), ("W", 1, 0, 100, None), ("V", 1, 0, 100, None)],
    ),
    Example(
        "web_campaign_uplift",
        [
            ("A", "clicked", 1, 1, 0, 0, 100, 0),
            ("A", "saw", 2, 2, 0, 0, 50, -50),
            ("A", "none", 1, 1, 0, 0, 100, 0),
        ],
    ),
    Example(
        "product_discount_points",
        [(1, "mug", "home", 20, 300), (2, "mug", "home", 0, 50)],
    ),
    Example(
        "sales_business_report",
        [
            ("avg_discount", "all", 10),
            ("top_product", "mug", 350),
            ("top_product", "unknown", 5),
        ],
        "section IN ('avg_discount', 'top_product', 'best_month')",
    ),
    Example(
        "review_sentiment_report",
        [
            ("sentiment", "positive", 0, 0),
            ("sentiment", "negative", 2, 50),
            ("sentiment", "neutral", 2, 50),
            ("complaint_theme", "delivery", 1, 50),
            ("complaint_theme", "pricing", 1, 50),
            ("product_risk", "Rose Lip Serum", 2, 100),
            ("product_risk", "Tulip", 0, 0),
        ],
    ),
    Example(
        "review_keyword_themes",
        [
            (1, "serum", "product_quality", "positive"),
            (3, "lip", "pricing", "neutral"),
            (4, None, "other", "negative"),
        ],
        "review_id != 2",
    ),
    Example(
        "ticket_weekly_sla",
        [("2025-12-29", 1, 1, 100, 8), ("2026-01-19", 2, 2, 0, 8.01)],
    ),
    Example(
        "moderation_regime_comparison",
        [("incident", 2, 3, 1.5, 100 / 3, 50), ("monday", 1, 1, 1, 0, 100)],
    ),
)
def test_job_returns_expected_rows(spark, data_dir, example):
    example.check(spark, data_dir)
