"""DuckDB SQL for the exact reference values used to validate estimates and predictions."""

from salesmart.queries.inputs_sql import COMPLETED, SALE_KEY, build_statement

_PERIOD_KEY = "ref_year * 100 + ref_month"

DISTINCT_COUNTS = build_statement("""
    SELECT span, count(DISTINCT seller_id), count(DISTINCT product_id),
           count(DISTINCT (seller_id, order_id))
    FROM (SELECT *, unnest([printf('%04d-%02d', ref_year, ref_month), printf('%04d', ref_year),
                            'all']) AS span
          FROM valid)
    GROUP BY span""")

COMPLETED_AMOUNTS = build_statement(f"SELECT state, amount FROM gold WHERE {COMPLETED}")

PRODUCT_ROW_COUNTS = build_statement(f"""
    SELECT ref_year, ref_month, product_id, count(*) AS product_rows,
           (sum(count(*)) OVER (PARTITION BY ref_year, ref_month))::BIGINT AS period_rows
    FROM valid WHERE {COMPLETED} GROUP BY ref_year, ref_month, product_id""")

SELLER_FEATURES = build_statement(f"""
    SELECT seller_id, ln(1 + coalesce(sum(money) FILTER ({COMPLETED}), 0)) AS log_revenue,
           count(DISTINCT {_PERIOD_KEY}) AS active_months,
           count(*) FILTER (status = 'cancelled') / count(*) AS cancel_share
    FROM sales GROUP BY seller_id""")

CHURN_LABELS = build_statement(f"""
    SELECT seller_id, NOT bool_or({_PERIOD_KEY} = 202512) AS went_inactive
    FROM completed GROUP BY seller_id HAVING bool_or({_PERIOD_KEY} = 202509)""")

RECENT_SALES = build_statement(
    f"SELECT {SALE_KEY} FROM sales WHERE {_PERIOD_KEY} > 202509"
)

REVENUE_ACTUALS = build_statement(f"""
    SELECT seller_id, (sum(money) FILTER ({_PERIOD_KEY} = 202511))::DOUBLE AS last_revenue,
           coalesce(sum(money) FILTER ({_PERIOD_KEY} = 202512), 0)::DOUBLE AS actual_revenue
    FROM completed GROUP BY seller_id HAVING last_revenue IS NOT NULL""")

PRODUCT_HOLDOUT_SPLIT = build_statement("""
    SELECT product_id, category, coalesce(category, '') <> '' AND product_id % 5 = 0 AS held_out
    FROM products""")
