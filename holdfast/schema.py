"""Column names, types and roles for telecom customer records."""

ID = "customer_id"
LABEL = "churn"
ROW_ORDER = "row_no"
MONTH = "cycle_month"
WEEK = "week_start"
SPLIT = "split_name"


def parse_ddl(ddl: str) -> dict[str, str]:
    """Parse a DDL string such as ``"a int, b string"`` into ``{"a": "int", "b": "string"}``."""
    return dict(field.split() for field in ddl.split(","))


def to_ddl(dtypes: dict[str, str]) -> str:
    """Format column types as a DDL string. The inverse of :func:`parse_ddl`."""
    return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())


# Customer snapshot columns grouped by business domain, in file order.
BLOCKS = {
    "contract": parse_ddl(
        """age int, gender string, region string, plan_type string, plan_price double,
        is_promotional_plan int, discount_amount double, price_increase_last_3m int,
        months_to_contract_end int, contract_renewal_date string, has_loyalty int,
        months_to_loyalty_end int, loyalty_end_date string"""
    ),
    "products": parse_ddl(
        "internet_service string, has_tv int, has_fixed int, tenure_months int"
    ),
    "service": parse_ddl(
        """network_outages_30d int, avg_signal_quality double, call_drop_rate double,
        avg_internet_speed double, service_failures_30d int, installation_delay_days int,
        repair_visits_90d int"""
    ),
    "usage": parse_ddl(
        """minutes_monthly int, data_gb_monthly double, sms_monthly int, usage_delta_pct double,
        days_since_last_usage int, active_days_30d int, night_usage_pct double, roaming_usage int,
        topup_frequency int, avg_usage_last_3m double, usage_trend_3m double"""
    ),
    "billing": parse_ddl(
        """payment_method string, billing_type string, late_payments_6m int, invoice_shock_flag int,
        avg_bill_last_6m double, bill_variation_pct double, collection_attempts_30d int,
        monthly_charges double, default_flag int, days_past_due int"""
    ),
    "support": parse_ddl(
        """support_calls_30d int, support_calls_90d int, complaints_30d int, tickets_open_30d int,
        last_complaint_reason string, resolution_time_avg double, first_call_resolution_flag int,
        transferred_calls_count int, last_contact_channel string"""
    ),
    "engagement": parse_ddl(
        """app_login_30d int, self_service_usage_30d int, marketing_open_rate double,
        campaign_response_flag int, last_offer_accepted int, days_since_last_interaction int"""
    ),
    "competition": parse_ddl(
        """portability_request_flag int, sim_swap_count int, competitor_offer_contact_flag int,
        retention_offer_made int, retention_offer_accepted int"""
    ),
    "satisfaction": parse_ddl(
        "nps_score double, nps_category string, nps_promoter_flag int, nps_detractor_flag int, csat_score double"
    ),
}

SNAPSHOT_TYPES = {
    ID: "string",
    **{name: dtype for block in BLOCKS.values() for name, dtype in block.items()},
    LABEL: "int",
    "churn_probability": "double",
}

DATE_COLUMNS = ("contract_renewal_date", "loyalty_end_date")
# Only available after the outcome is known.
POST_OUTCOME_COLUMNS = (
    "churn_probability",
    "retention_offer_made",
    "retention_offer_accepted",
)
LEAKAGE_COLUMNS = (*DATE_COLUMNS, *POST_OUTCOME_COLUMNS)

ATTRIBUTE_TYPES = {
    name: dtype
    for name, dtype in SNAPSHOT_TYPES.items()
    if name not in (ID, LABEL, *LEAKAGE_COLUMNS)
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)
TEXT_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if ATTRIBUTE_TYPES[name] == "string"
)
NUMERIC_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name not in TEXT_ATTRIBUTES)
ACTIVITY_ATTRIBUTES = (*BLOCKS["usage"], *BLOCKS["engagement"])

# Model features, in input order.
FEATURES = (*NUMERIC_ATTRIBUTES, *TEXT_ATTRIBUTES, "age_group")
SENSITIVE_ATTRIBUTES = ("gender", "age_group", "region", "plan_type")

# Request attributes recorded in the inference log.
LOGGED_TYPES = parse_ddl(
    """age double, gender string, region string, plan_type string, plan_price double,
    tenure_months double, monthly_charges double, nps_score double, support_calls_30d double,
    late_payments_6m double, avg_signal_quality double, call_drop_rate double,
    days_since_last_usage double, complaints_30d double, portability_request_flag double"""
)
LOGGED_FEATURES = (*LOGGED_TYPES, "age_group")

# Columns of the older, narrower CSV extracts, in file order.
BASIC_EXTRACT_TYPES = parse_ddl(
    """customer_id string, age int, gender string, region string, contract string,
    internet_service string, has_tv int, has_fixed int, tenure_months int, minutes_monthly int,
    data_gb_monthly double, sms_monthly int, usage_delta_pct double, monthly_charges double,
    total_charges double, default_flag int, days_past_due int, support_calls_30d int,
    support_calls_90d int, complaints_30d int, tickets_open_30d int, churn int"""
)
