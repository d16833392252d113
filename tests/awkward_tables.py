"""Generators for small edge-case tables: nulls, ties, duplicates, hot keys and boundary values.

All data is synthetic, including the misspelled and corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

Rows = list[dict]

# Activity bursts start just before hour, day and year boundaries, and inside a daylight-saving gap.
_BURST_START_TIMES = [
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 12, 4, 57),
    datetime(2024, 4, 9, 22, 56),
    datetime(2024, 4, 10, 11, 58),
    datetime(2024, 6, 30, 23, 57),
    datetime(2023, 12, 31, 23, 55),
    datetime(2024, 11, 3, 1, 57),
    datetime(2024, 11, 8, 16, 59),
]


def _to_decimals(*amounts) -> list:
    return [
        None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
        for amount in amounts
    ]


def _dates_from_offsets(base_date: date, *offsets: int) -> list[date]:
    return [base_date + timedelta(days=offset) for offset in offsets]


def _generate_rows(rng: random.Random, count: int, **choices) -> Rows:
    """Generate shuffled rows. Each column is sampled from a sequence or computed by a function of the row number."""
    return [
        {
            column: spec(row_number) if callable(spec) else rng.choice(spec)
            for column, spec in choices.items()
        }
        for row_number in rng.sample(range(1, count + 1), count)
    ]


def _with_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 20


def _generate_exposures(rng: random.Random) -> Rows:
    columns = {
        "user_id": ["u1", "u2", "u3"],
        "experiment_name": ['Old, "quoted"', "Nouveau café"],
        "variant": [
            "control",
            "treatment",
            "control",
            "treatment",
            "holdout",
            "Control",
        ],
        "channel": ["email", "push", "", "Email"],
        "exposure_month": ["2025-10", "2025-10", "2025-11"],
        "clicked": [0, 0, 1],
        "converted": [0, 0, 0, 1, 2],
        "revenue": [0.0, 0.0, 9.5, 120.25],
    }
    rows = _generate_rows(
        rng, 4000, experiment_id=["007", "007", "7", "7", "a/b=c %20", ""], **columns
    )
    for row in rows:
        if (
            row["variant"] == "treatment"
            and row["experiment_id"] in ("007", "7")
            and rng.random() < 0.5
        ):
            row["converted"] = int(row["experiment_id"] == "007")
    rows += _generate_rows(
        rng, 12, experiment_id=["tiny"], **{**columns, "exposure_month": ["2026-01"]}
    )
    rows += _generate_rows(
        rng, 60, experiment_id=["one arm"], **{**columns, "variant": ["control"]}
    )
    return rows + _generate_rows(
        rng, 200, experiment_id=["flat revenue"], **{**columns, "revenue": [0.1]}
    )


def _generate_payments(rng: random.Random) -> Rows:
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 1, 120, 180, 299, 299.999999, 300, 301, 420, 600)
    ]
    amounts = [
        -5,
        0,
        499.99,
        500,
        1000,
        2000,
        2000.5,
        2001,
        4900,
        4998.5,
        4999,
        5000,
        5101,
        9999,
        10000.5,
        25001,
    ]
    return _generate_rows(
        rng,
        700,
        transaction_id=lambda i: f"{'tT'[i % 2]}{i}",
        txn_time=lambda _: rng.choice(_BURST_START_TIMES) + rng.choice(offsets),
        sender_id=lambda _: rng.choice(
            ["hot", f"s{rng.randrange(200)}", f"s{rng.randrange(200)}"]
        ),
        receiver_id=["r1", "r1", "r2", "", None],
        sender_city=["Aston", "Brill", "aston", None],
        receiver_city=["Aston", "Brill", None],
        amount=_to_decimals(*amounts),
        transaction_type=["Bill", "Person", "all", None],
        upi_app=["One", "Two", None],
        device_type=["Feature Phone", "Tablet", None],
        is_new_receiver=[0, 0, 1, 2, None],
        is_fraud=[0, 0, 0, 1, 2, None],
        fraud_type=["Phishing", "Fake refund", None],
        transaction_status=[
            "Success",
            "Success",
            "Success",
            "Failed",
            "Pending",
            "success",
        ],
        sender_age=[11, 14, 15, 19, None],
        feature_used=["Scan", "Split", "", None],
        session_minutes=[0.5, 12.0, None],
    )


def _generate_feed(rng: random.Random) -> Rows:
    date_strings = [
        *(
            "2026-03-31",
            " 2026-03-31 ",
            "2026-3-1",
            "31/03/2026",
            "1/3/2026",
            "03-31-2026",
            "31-mAr-2026",
        ),
        *(
            "March 31, 2026",
            "may 3, 2026",
            "31-MARCH-2026",
            "Mar 31, 2026",
            "2026-02-30",
            "29/02/2024",
            "31/03/26",
        ),
        *(
            "13-31-2026",
            "2026-03-31\n",
            "20260331",
            "2026-03-31 10:00",
            "3-Sept-2026",
            "",
            "soon",
            None,
        ),
    ]
    rows = _generate_rows(
        rng,
        900,
        transaction_id=lambda _: f"t{rng.randrange(650)}",
        customer_id=lambda _: rng.choice(
            ["k1", "k1", "k2", f"k{rng.randrange(60)}", " k1", "", "  ", None]
        ),
        booked_on=_dates_from_offsets(
            date(2025, 12, 24), 0, 1, 6, 7, 8, 8, 14, 15, 38, 39, 130
        ),
        value_date=date_strings,
        amount=_to_decimals(-20, 0, 5, 100, 8999.99, 9000, 9500, 9999.99, 10000, None),
        channel=[
            "Cash",
            "CASH ",
            "n.e.f.t.",
            "NEFT",
            "netbanking",
            "Net Banking",
            "U.P.I.",
            "pigeon",
            "",
            None,
        ],
        txn_type=[
            "deposit",
            "deposit",
            "purchase",
            "withdrawal",
            "Deposit",
            "adjustment",
            None,
        ],
        category=["Food", None],
        transaction_status=["Settled", "Pending", None],
        memo=['said "hi",\nthen left\\', " padded ", "", None],
    )
    return [
        {**row, "line_no": line_no}
        for line_no, row in enumerate(_with_duplicates(rng, rows))
    ][::-1]


def _generate_profiles(rng: random.Random) -> Rows:
    def generate_node_stays(_) -> list | None:
        starts = [*_dates_from_offsets(date(2020, 1, 1), 0, 3, 20), None]
        ends = [
            *_dates_from_offsets(date(2020, 1, 1), 5, 11, 40, 41),
            date(9999, 12, 31),
            None,
        ]
        stays = _generate_rows(
            rng,
            rng.randrange(6),
            node_no=[1, 2, 3, None],
            start_date=starts,
            end_date=ends,
        )
        return rng.choice([stays, stays * 2, [*stays, None], None])

    return _generate_rows(
        rng,
        45,
        customer_id=lambda i: f"k{i}",
        risk_rating=["Low", "High", None],
        kyc_status=["Complete", "Pending", "Expired", "Missing", None],
        account_age_months=[1, 30, None],
        customer_segment=["Retail", None],
        bank_region=["North", "South", None],
        node_stays=generate_node_stays,
    ) + [{"customer_id": "alone", "bank_region": "Empty", "node_stays": []}]


def _alerts(rng: random.Random) -> Rows:
    return _generate_rows(
        rng,
        200,
        alert_id=lambda i: f"a{i}",
        transaction_id=lambda _: rng.choice(
            ["t1", f"t{rng.randrange(700)}", f"t{rng.randrange(700)}", "T1", None]
        ),
        alert_type=[
            "Structuring",
            "Velocity",
            "Round-Amount",
            "High-Risk Country",
            "Dormant-Reactivation",
            "x",
            None,
        ],
        alert_date=_dates_from_offsets(date(2025, 12, 24), 0, 7, 8, 40, 170),
        alert_status=["Open", "Escalated", "Closed", "closed", None],
        resolution_days=[0, 7, 8, None],
    ) + [
        {"alert_id": "rare", "alert_type": "Only once", "alert_date": date(2026, 1, 1)}
    ]


def _generate_clicks(rng: random.Random) -> Rows:
    start_times = [
        datetime(2020, *day, 23, 58)
        for day in ((1, 1), (1, 14), (1, 28), (1, 31), (3, 8), (3, 31), (4, 1))
    ]
    rows = []
    for visit in range(120):
        start_time, user_id = rng.choice(start_times), rng.choice(
            [1, rng.randrange(40), rng.randrange(40), None]
        )
        influencer = rng.choice([f"i{rng.randrange(25)}", "hot", None])
        referrers = _generate_rows(
            rng,
            3,
            influencer_id=[influencer],
            platform=["Tube", "Gram", None],
            tier=["Nano", None],
        )
        rows += _generate_rows(
            rng,
            300 if visit == 0 else rng.randrange(1, 7),
            visit_id=[f"v{visit}"],
            sequence_number=lambda i: 8 * i - 80,
            cookie_id=[f"c{visit % 50}", "shared"],
            user_id=[user_id, user_id, user_id, None, user_id and user_id + 1],
            event_time=[
                start_time + timedelta(minutes=minutes) for minutes in range(4)
            ],
            event_type=[1, 1, 1, 2, 2, 3, 4, 5, 9],
            page_name=["Checkout", "Home", "Tuna", "Crab, fresh", None],
            product_id=[1, 2, 3, None],
            product_category=["Fish", "Shell", None],
            referrer=[*referrers, None],
            cost_usd=_to_decimals(0, 4, 16, None, None),
            revenue_usd=_to_decimals(0, 3.2, 4.01, 4.4, 7.2, None, None, None),
        )
    return _with_duplicates(rng, rows)


def _generate_plan_starts(rng: random.Random) -> Rows:
    start_dates = _dates_from_offsets(
        date(2020, 6, 15), -200, 0, 0, 30, 31, 60, 61, 199, 200, 225
    )
    rows = _generate_rows(
        rng,
        260,
        customer_id=range(1, 70),
        plan_code=[0, 0, 1, 2, 3, 4, 7],
        start_date=start_dates,
    )
    return _with_duplicates(rng, rows)


def _generate_food_orders(rng: random.Random) -> Rows:
    ingredients = [
        "basil,Feta , basil",
        " leek",
        "feta",
        "ÄPFEL,,null",
        "null, nan",
        ",",
        " NaN ",
        "NULL",
        " ",
        "",
        None,
    ]

    def generate_dishes(_) -> list | None:
        menu = ["Ember Roll", "Dusk Bowl", "dusk bowl", "Éclair", "", None]
        prices = [8, 12, 0, None]
        dishes = _generate_rows(
            rng,
            rng.randrange(4),
            dish=menu,
            price=prices,
            recipe=ingredients,
            exclusions=ingredients,
            extras=ingredients,
        )
        return rng.choice([dishes, dishes, dishes * 2, [None, *dishes], None])

    offsets = [
        -728,
        -533,
        -532,
        -365,
        -99,
        -85,
        -84,
        -29,
        -28,
        -1,
        0,
        6,
        7,
        28,
        83,
        84,
        200,
        230,
        231,
    ]
    order_dates = _dates_from_offsets(date(2020, 6, 15), *offsets)
    rows = _generate_rows(
        rng,
        500,
        order_id=lambda i: i,
        customer_id=lambda _: rng.choice(
            [1, rng.randrange(90), rng.randrange(90), None]
        ),
        order_time=lambda _: datetime(
            *rng.choice(order_dates).timetuple()[:3],
            rng.choice([0, 1, 2, 17, 18, 21, 22]),
        ),
        week_date=[
            "15/6/20",
            "15/06/20",
            "1/1/99",
            "31/2/20",
            "15/6/2020",
            " 15/6/20",
            "15/6/20\n",
            None,
        ],
        platform=["Quick", "Quick", "Dash"],
        sales_region=["North", "South", None],
        city=["Aston", "Brill", None],
        segment=["C1", "F2", "F4", "c3", "C1 ", " null", "NaN", "", None],
        customer_type=["New", None],
        payment_method=["UPI", "upi", "Cash", None],
        order_value=_to_decimals(0, 0.01, 10, 10.05, 33.33, -4.01, None),
        discount_amount=_to_decimals(0, 1.5, None),
        runner_id=[1, 2, 3, None],
        distance=[
            "7.2km",
            " 10 KM ",
            "about 3.km",
            ".5",
            "-2",
            "0",
            "0.0 km",
            "far",
            "null",
            None,
        ],
        duration=["18 mins", "1.5h", "0", "NaN", None],
        cancellation=[" No answer ", "null", "nan", " ", None],
        dishes=generate_dishes,
    )
    for row in rows:
        pickup_time = str(
            row["order_time"] + timedelta(seconds=rng.choice([-90, 60, 61, 615, 5400]))
        )
        invalid_times = [pickup_time[:-3], "2020-02-30 10:00:00", "null", None]
        row["pickup_time"] = rng.choice(
            [pickup_time, pickup_time, f" {pickup_time} ", *invalid_times]
        )
    outlier = {
        "order_id": 0,
        "order_time": datetime(2022, 5, 5),
        "platform": "Rare",
        "city": "Far",
        "runner_id": 9,
    }
    return [*rows, outlier]


def _generate_staff(rng: random.Random) -> Rows:
    manager_edge_cases = {1: None, 2: 9999, 3: 3, 4: 5, 5: 6, 6: 4}
    rows = _generate_rows(
        rng,
        700,
        employee_id=lambda i: i,
        manager_id=lambda i: manager_edge_cases.get(
            i, rng.choice([1, i - 1, rng.randrange(i)])
        ),
        gender=["Male", "Female", "Female", "male", None],
        city=["Aston", "Brill", None],
        department=["Sales", "all", None],
        job_role=["Analyst", "Clerk", None],
        tier=["L1", None],
        company_type=["Startup", None],
        industry=["Tech", None],
        experience_years=[-1, 0, 0, 1, 2, 2, 3, 5, 6, 10, 11, 15, 16, None],
        education=["School", "PhD", None],
        remote_work=["Yes", "No", None],
        overtime=["Yes", None],
        performance_rating=["Good", None],
        base_salary=_to_decimals(0, 5, 5, 5.01, 12.5, -3, 99999.99, None),
        bonus=_to_decimals(0, 0.25, None),
        hire_date=[date(2016, 12, 31), date(2019, 1, 1), date(2026, 7, 1)],
        term_date=[date(2019, 1, 1), date(2022, 3, 3), None, None],
    )
    # Add roles that tie on a fractional mean salary but have different headcounts.
    for role, headcount in (
        ("Tie one", 1),
        ("Tie three", 3),
        ("Tie seven", 7),
        ("Tie nine", 9),
    ):
        employee = {
            "job_role": role,
            "industry": role,
            "gender": "Male",
            "base_salary": Decimal("0.10"),
        }
        rows += [
            {
                **employee,
                "employee_id": len(rows) + 1 + n,
                "hire_date": date(2020, 1, 1),
            }
            for n in range(headcount)
        ]
    return rows


def _generate_advisor_months(rng: random.Random) -> Rows:
    metrics = {}
    for program in ("retention", "migration", "rider", "ci", "referral"):
        metrics[f"{program}_target"] = [*[20] * 12, 200, 0, -5, None]
        metrics[f"{program}_achieved"] = [12, 14, 16, 17, 18, 19, 26, 199, -1, None]
    months = [
        "Dec-25",
        "Jan-26",
        "Feb-26",
        "Apr-26",
        "JAN-26",
        "Jan-2026",
        "Foo-26",
        "Jan-99",
    ]
    keys = [
        (advisor, month)
        for advisor in [*range(1, 40), 5000]
        for month in months
        if rng.random() < 0.8
    ]
    rows = [
        {
            "advisor_id": advisor,
            "month_year": month,
            **_generate_rows(rng, 1, **metrics)[0],
        }
        for advisor, month in keys
    ]
    return _with_duplicates(rng, [*rows, {"advisor_id": 3, "month_year": "May-26"}])


def _generate_cases(rng: random.Random) -> Rows:
    rows = _generate_rows(
        rng,
        1500,
        ticket_id=lambda i: i,
        opened_on=_dates_from_offsets(
            date(2025, 12, 27), *range(12), 38, 39, 43, 44, -1091
        ),
        desk=["support", "moderation", "moderation", "Support"],
        category=["Spam", "Billing", None],
        priority=["P1", "P2", None],
        agent_id=[1, 2, 2, 3, 4, 5, 5000, None],
        resolution_hours=_to_decimals(*[0.5] * 10, 4, 24, 24, 24.01, 150, None),
        sla_target_hours=[24, 24, None],
        ticket_status=["Resolved", "Escalated", None],
        csat_score=[1, 5, None],
        qa_result=["Correct", "False Positive", "False Negative", None],
    )
    outlier = {
        "ticket_id": 0,
        "opened_on": date(2026, 5, 3),
        "desk": "support",
        "category": "Rare",
        "priority": "P9",
    }
    return [*rows, {**outlier, "agent_id": 8}]


def _generate_reviews(rng: random.Random) -> Rows:
    def generate_reply_line() -> str:
        review_id = rng.randrange(170)
        id_field = rng.choice(
            [
                f"{review_id}",
                f"#00{review_id}:",
                f"{review_id}. ",
                "1 of 2",
                "id",
                "9" * 19,
            ]
        )
        sentiment = rng.choice(
            ["negative", " NEGATIVE\t", "positive", "neutral", "mixed", ""]
        )
        theme = rng.choice(
            [
                "|delivery",
                "|Pricing\r",
                "|packaging|high",
                "|\x0bother",
                "|effectiveness",
                "|",
                "",
            ]
        )
        return rng.choice([f"{id_field}|{sentiment}{theme}"] * 9 + ["Here you go:"])

    return _generate_rows(
        rng,
        150,
        review_id=lambda i: i,
        product=[
            "Rose LOTION",
            "Tulip tea",
            "Rosé",
            "Sleep protein",
            "Bamboo",
            "Kadha",
            "Foam",
            "",
            None,
        ],
        sentiment_label=["positive", "negative", "Neutral", None],
        review_text=[
            'Lovely, "really"\nlovely 😊 ' * 9,
            "BROKE AT ONCE!",
            "...",
            "",
            None,
        ],
        classifier_reply=lambda _: rng.choice(
            ["\n".join(generate_reply_line() for _ in range(6)), "", None, None, None]
        ),
    )


def _generate_order_lines(rng: random.Random) -> Rows:
    invalid_values = [float("nan"), float("inf"), float("-inf"), None]
    rows = _generate_rows(
        rng,
        900,
        l_orderkey=lambda _: rng.choice([1, rng.randrange(90), rng.randrange(90)]),
        l_partkey=[*range(32), None],
        l_quantity=[*[0.5, 1.0, 1.0, 2.0, 3.0] * 6, *invalid_values],
        l_extendedprice=[*[0.0, 10.0, 99.5, 1024.25] * 8, *invalid_values],
        l_discount=[*[0.0, 0.07, 0.1] * 10, *invalid_values],
        l_shipdate=[
            datetime(2020, 1, 31, 23, 59),
            datetime(2020, 2, 1),
            datetime(2021, 2, 1),
            None,
        ],
    )
    same_discount = {
        "l_orderkey": 2,
        "l_quantity": 1.0,
        "l_extendedprice": 5.0,
        "l_discount": 0.07,
    }
    return _with_duplicates(rng, rows) + [
        {**same_discount, "l_partkey": key} for key in [101] * 3 + [102] * 11 + [103]
    ]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    part_names = [*"abcdefghijklmnopqrst", "Ä", "B", "unknown", None]
    part_attributes = {"p_brand": ["X", "Y", None], "p_type": ["T", "U", None]}
    parts = _generate_rows(
        rng, 30, p_partkey=lambda i: i, p_name=part_names, **part_attributes
    )
    order_dates = [
        datetime(2020, 1, 31, 23, 59),
        datetime(2020, 2, 1),
        datetime(2020, 4, 15),
        None,
    ]
    return {
        "ab_events": _generate_exposures(rng),
        "upi_transactions": _generate_payments(rng),
        "bank_transactions": _generate_feed(rng),
        "risk_profiles": _generate_profiles(rng),
        "aml_alerts": _alerts(rng),
        "web_events": _generate_clicks(rng),
        "subscriptions": _generate_plan_starts(rng),
        "delivery_orders": _generate_food_orders(rng),
        "employees": _generate_staff(rng),
        "advisor_performance": _generate_advisor_months(rng),
        "support_tickets": _generate_cases(rng),
        "product_reviews": _generate_reviews(rng),
        "lineitem": _generate_order_lines(rng),
        "orders": _generate_rows(
            rng, 80, o_orderkey=lambda i: i, o_orderdate=order_dates
        ),
        "part": parts
        + [{"p_partkey": key, "p_type": "Flat discount"} for key in (101, 102, 103)],
    }
