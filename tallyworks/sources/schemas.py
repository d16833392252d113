"""Explicit schemas for all input tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """An input table definition: its name in the data folder and the Spark type of each column.

    `required` lists the non-nullable columns; files missing any of them are rejected.
    `multiline` marks tables with free-text fields that may contain line breaks. Their CSV files are
    not splittable, so large feeds should be delivered as many files.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    multiline: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# One row per user exposure to an experiment.
AB_EVENTS = Table(
    "ab_events",
    {
        "user_id": "string",
        "experiment_id": "string",
        "experiment_name": "string",
        "variant": "string",
        "channel": "string",
        "exposure_month": "string",
        "clicked": "int",
        "converted": "int",
        "revenue": "double",
    },
    required=(
        "user_id",
        "experiment_id",
        "experiment_name",
        "variant",
        "channel",
        "exposure_month",
        "clicked",
        "converted",
        "revenue",
    ),
)

# One row per payment attempt in a wallet app.
UPI_TRANSACTIONS = Table(
    "upi_transactions",
    {
        "transaction_id": "string",
        "txn_time": "timestamp_ntz",
        "sender_id": "string",
        "receiver_id": "string",
        "sender_city": "string",
        "receiver_city": "string",
        "amount": "decimal(12,2)",
        "transaction_type": "string",
        "upi_app": "string",
        "device_type": "string",
        "is_new_receiver": "int",
        "is_fraud": "int",
        "fraud_type": "string",
        "transaction_status": "string",
        "sender_age": "int",
        "feature_used": "string",
        "session_minutes": "double",
    },
    required=(
        "transaction_id",
        "txn_time",
        "sender_id",
        "amount",
        "transaction_status",
    ),
)

# One row per record in a bank's reporting feed. A transaction may be resent with a new line number.
BANK_TRANSACTIONS = Table(
    "bank_transactions",
    {
        "line_no": "bigint",
        "transaction_id": "string",
        "customer_id": "string",
        "booked_on": "date",
        "value_date": "string",
        "amount": "decimal(12,2)",
        "channel": "string",
        "txn_type": "string",
        "category": "string",
        "country": "string",
        "transaction_status": "string",
        "reference_id": "string",
        "memo": "string",
    },
    required=("line_no", "transaction_id", "booked_on"),
    multiline=True,
)

# One row per bank customer.
RISK_PROFILES = Table(
    "risk_profiles",
    {
        "customer_id": "string",
        "risk_rating": "string",
        "kyc_status": "string",
        "account_age_months": "int",
        "customer_segment": "string",
        "bank_region": "string",
        "node_stays": "array<struct<node_no:int,start_date:date,end_date:date>>",
    },
    required=("customer_id",),
)

# One row per anti-money laundering (AML) alert.
AML_ALERTS = Table(
    "aml_alerts",
    {
        "alert_id": "string",
        "transaction_id": "string",
        "alert_type": "string",
        "alert_date": "date",
        "alert_status": "string",
        "resolution_days": "int",
    },
    required=("alert_id", "alert_date"),
)

# One row per clickstream event. Rows with the same visit and sequence number are duplicates.
WEB_EVENTS = Table(
    "web_events",
    {
        "visit_id": "string",
        "sequence_number": "int",
        "cookie_id": "string",
        "user_id": "bigint",
        "event_time": "timestamp_ntz",
        "event_type": "int",
        "page_name": "string",
        "product_id": "bigint",
        "product_category": "string",
        "referrer": "struct<influencer_id:string,platform:string,tier:string>",
        "cost_usd": "decimal(12,2)",
        "revenue_usd": "decimal(12,2)",
    },
    required=("visit_id", "sequence_number", "cookie_id", "event_time", "event_type"),
)

# One row per subscription plan start.
SUBSCRIPTIONS = Table(
    "subscriptions",
    {
        "customer_id": "bigint",
        "plan_code": "int",
        "start_date": "date",
    },
    required=("customer_id", "plan_code", "start_date"),
)

# One row per food order, with manually entered delivery details and one `dishes` element per portion.
DELIVERY_ORDERS = Table(
    "delivery_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_time": "timestamp_ntz",
        "week_date": "string",
        "platform": "string",
        "sales_region": "string",
        "city": "string",
        "segment": "string",
        "customer_type": "string",
        "payment_method": "string",
        "order_value": "decimal(12,2)",
        "discount_amount": "decimal(12,2)",
        "runner_id": "bigint",
        "pickup_time": "string",
        "distance": "string",
        "duration": "string",
        "cancellation": "string",
        "dishes": "array<struct<dish:string,price:int,recipe:string,exclusions:string,extras:string>>",
    },
    required=("order_id", "order_time", "platform"),
    multiline=True,
)

# One row per current or former employee.
EMPLOYEES = Table(
    "employees",
    {
        "employee_id": "bigint",
        "manager_id": "bigint",
        "gender": "string",
        "city": "string",
        "department": "string",
        "job_role": "string",
        "tier": "string",
        "company_type": "string",
        "industry": "string",
        "experience_years": "int",
        "education": "string",
        "remote_work": "string",
        "overtime": "string",
        "performance_rating": "string",
        "base_salary": "decimal(12,2)",
        "bonus": "decimal(12,2)",
        "hire_date": "date",
        "term_date": "date",
    },
    required=("employee_id", "hire_date"),
)

# Monthly targets and actuals per advisor. Rows with the same advisor and month are duplicates.
ADVISOR_PERFORMANCE = Table(
    "advisor_performance",
    {
        "advisor_id": "bigint",
        "month_year": "string",
        "retention_target": "int",
        "retention_achieved": "int",
        "migration_target": "int",
        "migration_achieved": "int",
        "rider_target": "int",
        "rider_achieved": "int",
        "ci_target": "int",
        "ci_achieved": "int",
        "referral_target": "int",
        "referral_achieved": "int",
    },
    required=("advisor_id", "month_year"),
)

# One row per support case or moderation review.
SUPPORT_TICKETS = Table(
    "support_tickets",
    {
        "ticket_id": "bigint",
        "opened_on": "date",
        "desk": "string",
        "category": "string",
        "priority": "string",
        "agent_id": "bigint",
        "resolution_hours": "decimal(12,2)",
        "sla_target_hours": "int",
        "ticket_status": "string",
        "csat_score": "int",
        "qa_result": "string",
    },
    required=("ticket_id", "opened_on", "desk"),
)

# One row per customer review. The last review in each batch contains the classifier's raw reply for that batch.
PRODUCT_REVIEWS = Table(
    "product_reviews",
    {
        "review_id": "bigint",
        "product": "string",
        "sentiment_label": "string",
        "review_text": "string",
        "classifier_reply": "string",
    },
    required=("review_id",),
    multiline=True,
)

# One row per retail order line item.
LINEITEM = Table(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "timestamp_ntz",
    },
    required=("l_orderkey",),
)

# One row per retail order.
ORDERS = Table(
    "orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
        "o_orderpriority": "string",
    },
    required=("o_orderkey",),
)

# One row per retail product.
PART = Table(
    "part",
    {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
        "p_retailprice": "double",
    },
    required=("p_partkey",),
)
