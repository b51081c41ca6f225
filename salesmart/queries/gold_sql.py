"""DuckDB SQL queries for building and maintaining the gold star schema."""

from salesmart.queries.inputs_sql import (
    BUSINESS_KEY,
    COMPLETED,
    IMPLAUSIBLE_DATE,
    sum_money,
    standardise_sellers,
    build_statement,
)
from salesmart.queries.silver_sql import MERGE_CTES, SILVER_COLUMNS

GOLD_STAR_BUILD = build_statement(
    f"""
    SELECT {SILVER_COLUMNS}, state, product_name, category, net_amount, year_month FROM gold"""
)

GOLD_DIM_SELLER = build_statement("SELECT * FROM dim_seller")

GOLD_DIM_PRODUCT = build_statement("SELECT * FROM dim_product")

SELLER_LATE_REGISTRATION = build_statement(
    """
    SELECT *, 'unchanged' AS outcome FROM dim_seller ANTI JOIN latest USING (seller_id)
    UNION ALL
    SELECT seller_id, u.seller_name, u.state, false,
           CASE WHEN d.is_unregistered IS NULL THEN 'inserted'
                WHEN d.is_unregistered THEN 'resolved'
                WHEN d.seller_name IS DISTINCT FROM u.seller_name
                  OR d.state IS DISTINCT FROM u.state THEN 'updated'
                ELSE 'unchanged'
           END
    FROM latest u LEFT JOIN dim_seller d USING (seller_id)""",
    latest=f"""
        SELECT DISTINCT ON (seller_id) * FROM ({standardise_sellers("seller_updates")})
        WHERE seller_id IS NOT NULL
        ORDER BY seller_id, received_at DESC, seller_name NULLS LAST, state NULLS LAST""",
)

DATE_DIMENSION_GAPS = build_statement(f"""
    SELECT sale_date, count(*) AS sale_rows, count(DISTINCT seller_id) AS sellers,
           {IMPLAUSIBLE_DATE} AS implausible
    FROM sales WHERE year(sale_date) <> 2025 GROUP BY sale_date""")

GOLD_INCREMENTAL_REFRESH = build_statement(
    f"""
    SELECT ref_year, ref_month,
           ref_year * 100 + ref_month IN (SELECT ref_year * 100 + ref_month FROM touched)
               AS rewritten,
           count(*) AS fact_rows, count(*) FILTER ({COMPLETED}) AS total_orders,
           {sum_money()}::DOUBLE AS total_revenue,
           {sum_money("money - money_off")}::DOUBLE AS net_revenue
    FROM merged GROUP BY ref_year, ref_month""",
    **MERGE_CTES,
    touched=f"""
        SELECT ref_year, ref_month FROM winners
        UNION SELECT ref_year, ref_month FROM sales SEMI JOIN winners USING ({BUSINESS_KEY})""",
)
