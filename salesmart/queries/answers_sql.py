"""DuckDB SQL for the eleven standard business questions."""

from salesmart.queries.inputs_sql import (
    COMPLETED,
    sum_money,
    rounded_ratio,
    percent_of_rows,
    build_statement,
)

_TOTAL_REVENUE = f"{sum_money()}::DOUBLE AS total_revenue"

SELLER_MONTHS = f"""
    SELECT seller_id, ref_year, ref_month, {sum_money()} AS revenue,
           lag(revenue, 1) OVER months AS prev1, lag(revenue, 2) OVER months AS prev2
    FROM completed GROUP BY seller_id, ref_year, ref_month
    WINDOW months AS (PARTITION BY seller_id ORDER BY ref_year, ref_month)"""

MONTHLY_REVENUE = build_statement(f"""
    SELECT ref_year, ref_month, {_TOTAL_REVENUE}, count(*) AS total_orders
    FROM completed GROUP BY ALL""")

AVG_TICKET = build_statement(f"""
    SELECT {rounded_ratio("sum(money)", "count(*)")} AS avg_ticket FROM completed""")

TOP5_PRODUCTS_REVENUE = build_statement(f"""
    SELECT product_id, product_name, {_TOTAL_REVENUE} FROM gold WHERE {COMPLETED}
    GROUP BY ALL ORDER BY total_revenue DESC, product_id LIMIT 5""")

TOP5_PRODUCTS_QTY = build_statement(f"""
    SELECT product_id, product_name, sum(quantity)::BIGINT AS total_quantity
    FROM gold WHERE {COMPLETED}
    GROUP BY ALL ORDER BY total_quantity DESC, product_id LIMIT 5""")

TOP5_SELLERS = build_statement(f"""
    SELECT seller_id, seller_name, {_TOTAL_REVENUE} FROM completed JOIN dim_seller USING (seller_id)
    GROUP BY ALL ORDER BY total_revenue DESC, seller_id LIMIT 5""")

RECURRING_SELLERS = build_statement("""
    SELECT if(months > 1, 'Recorrente', 'Novo') AS tipo, count(*) AS quantidade
    FROM (SELECT count(DISTINCT (ref_year, ref_month)) AS months FROM sales GROUP BY seller_id)
    GROUP BY ALL""")

CANCEL_PCT = build_statement(f"""
    SELECT count(*) AS total, sum((status = 'cancelled')::INTEGER)::BIGINT AS cancelados,
           {percent_of_rows("status = 'cancelled'")} AS pct_cancelados
    FROM sales""")

REVENUE_BY_STATE = build_statement(f"""
    SELECT state, {_TOTAL_REVENUE} FROM gold WHERE {COMPLETED} GROUP BY ALL""")

INACTIVE_SELLERS = build_statement("""
    SELECT seller_id, seller_name, max(sale_date) AS last_sale,
           (DATE '2025-12-31' - last_sale)::INTEGER AS days_inactive
    FROM completed JOIN dim_seller USING (seller_id)
    GROUP BY seller_id, seller_name HAVING days_inactive > 30""")

SELLER_MOM = build_statement(f"""
    SELECT seller_id, ref_year, ref_month, m.revenue::DOUBLE AS revenue,
           prev1::DOUBLE AS prev_revenue,
           {rounded_ratio("100 * (m.revenue - prev1)", "prev1")} AS mom_pct
    FROM ({SELLER_MONTHS}) m WHERE prev1 IS NOT NULL""")

CONSECUTIVE_DROPS = build_statement(f"""
    SELECT seller_id, ref_year, ref_month, m.revenue::DOUBLE AS revenue,
           m.prev1::DOUBLE AS prev1, m.prev2::DOUBLE AS prev2
    FROM ({SELLER_MONTHS}) m WHERE m.revenue < m.prev1 AND m.prev1 < m.prev2""")
