"""Schemas of the raw exports.

Columns that may contain the source's missing-value token are strings, regardless of logical type.
Explicit schemas avoid a schema inference pass on every read.
"""

_SUBSCRIPTION_FIELDS = """
    customer_id bigint, plan_id bigint, start_date date, end_date date,
    meals_regular int, meals_exceptional string, renewal_date string,
    payment_status string, payment_date string, product_name string,
    gross_plan_price string, net_plan_price string, meal_price string,
    product_discount string, plan_discount string, total_discount string,
    total_price string, total_credit string
"""

SCHEMAS = {
    "customers": "customer_id bigint, region string, street_id bigint",
    "subscriptions": f"subscription_id bigint, {_SUBSCRIPTION_FIELDS}, loaded_on date",
    "complaints": """
        complaint_id bigint, customer_id bigint, complaint_date timestamp_ntz,
        product_id string, product_name string, complaint_type_id int,
        solution_type_id string, solution_desc string,
        feedback_type_id string, feedback_desc string, loaded_on date
    """,
    "deliveries": """
        delivery_id bigint, subscription_id bigint,
        delivery_date timestamp_ntz, delivery_class string
    """,
    "price_plans": """
        plan_id bigint, plan_name string, plan_type string,
        plan_days int, plan_size int, discount_pct int
    """,
    "subscription_updates": f"""
        update_id bigint, subscription_id bigint, updated_at timestamp_ntz, change_kind string,
        {_SUBSCRIPTION_FIELDS}
    """,
    "subscription_revisions": """
        revision_id bigint, subscription_id bigint, replaced_at timestamp_ntz,
        customer_id bigint, start_date date, end_date date,
        meals_regular int, meals_exceptional string,
        payment_status string, payment_date string, product_name string, meal_price string,
        product_discount string, plan_discount string, total_discount string,
        total_price string, total_credit string, loaded_on date
    """,
    "complaint_file_lines": "line_id bigint, file_name string, line_text string",
}

# Tables in a full extract. Revisions predate it; updates and complaint file lines are later feeds.
EXTRACT_TABLES = (
    "customers",
    "subscriptions",
    "complaints",
    "deliveries",
    "price_plans",
)
