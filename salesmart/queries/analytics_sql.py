"""DuckDB SQL for the revenue, seller and product analytics."""

from salesmart.queries.answers_sql import SELLER_MONTHS
from salesmart.queries.inputs_sql import (
    COMPLETED,
    sum_money,
    percent_of_rows,
    build_statement,
)

_MONTH_INDEX = "ref_year * 12 + ref_month - 1"

REVENUE_RESTATEMENT = build_statement(
    f"""
    SELECT year_month,
           {sum_money(where="filed = year_month")}::DOUBLE AS reported_revenue,
           {sum_money(where="dated = year_month")}::DOUBLE AS dated_revenue,
           {sum_money(where="dated <> year_month")}::DOUBLE AS moved_out,
           {sum_money(where="filed <> year_month")}::DOUBLE AS moved_in
    FROM (SELECT *, unnest(list_distinct([filed, dated])) AS year_month FROM labelled)
    GROUP BY year_month""",
    labelled="""
        SELECT money, printf('%04d-%02d', ref_year, ref_month) AS filed,
               left(sale_date::VARCHAR, 7) AS dated
        FROM completed""",
)

REVENUE_BRIDGE = build_statement(
    f"""
    SELECT (m // 12)::INTEGER AS ref_year, (m % 12 + 1)::INTEGER AS ref_month,
           {sum_money("now", "true")}::DOUBLE AS revenue,
           {sum_money("now", "m = started")}::DOUBLE AS new,
           {sum_money("now", "earlier IS NULL AND m > started")}::DOUBLE AS returned,
           {sum_money("now - earlier", "now > earlier")}::DOUBLE AS grown,
           {sum_money("now - earlier", "now < earlier")}::DOUBLE AS shrunk,
           {sum_money("-earlier", "now IS NULL")}::DOUBLE AS lapsed
    FROM earned
    FULL JOIN (SELECT seller_id, m + 1 AS m, now AS earlier FROM earned) USING (seller_id, m)
    RIGHT JOIN (SELECT unnest(generate_series(min(m), max(m))) AS m FROM earned) USING (m)
    GROUP BY m""",
    earned=f"""
        SELECT *, min(m) OVER (PARTITION BY seller_id) AS started
        FROM (SELECT seller_id, {_MONTH_INDEX} AS m, sum(money) AS now FROM completed GROUP BY ALL)""",
)

REVENUE_CUBE = build_statement(f"""
    SELECT grouping(state, category, year_month)::INTEGER AS rolled_up, state, category, year_month,
           count(*) AS sale_rows, count(DISTINCT (seller_id, order_id)) AS orders,
           sum(quantity)::BIGINT AS units, {sum_money()}::DOUBLE AS revenue,
           {sum_money("money - money_off")}::DOUBLE AS net_revenue
    FROM gold WHERE {COMPLETED}
    GROUP BY CUBE (state, category, year_month) HAVING count(*) > 0""")

DAILY_REVENUE_CALENDAR = build_statement(
    f"""
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_id, day::VARCHAR AS date, year(day) AS year,
           month(day) AS month, monthname(day) AS month_name, quarter(day) AS quarter,
           dayname(day) AS day_of_week,
           {sum_money(where="sale_date = day")}::DOUBLE AS revenue,
           {sum_money(where="sale_date > day - 7")}::DOUBLE AS revenue_7d,
           {sum_money(where="year(sale_date) = 2025")}::DOUBLE AS revenue_ytd
    FROM days LEFT JOIN takings ON sale_date <= day GROUP BY day""",
    days="SELECT DATE '2025-01-01' + range::INTEGER AS day FROM range(365)",
    takings="SELECT sale_date, sum(money) AS money FROM completed GROUP BY ALL",
)

ORDER_TICKET_BY_MONTH = build_statement("""
    SELECT year_month, count(*) AS orders, avg(ticket) AS avg_ticket,
           median(ticket::DOUBLE) AS median_ticket, avg(lines) AS avg_lines
    FROM (SELECT left(min(sale_date)::VARCHAR, 7) AS year_month, sum(money) AS ticket,
                 count(*) AS lines
          FROM completed GROUP BY seller_id, order_id)
    GROUP BY ALL""")

SELLER_SCORECARD = build_statement(
    """
    SELECT d.*, coalesce(t.revenue, 0)::DOUBLE AS revenue,
           rank() OVER (ORDER BY coalesce(t.revenue, 0) DESC) AS revenue_rank,
           coalesce(t.months, 0) AS active_months, cancel_pct, last_sale,
           coalesce(DATE '2025-12-31' - last_sale > 30, false) AS inactive,
           coalesce(f.months, 0) AS drop_months
    FROM dim_seller d LEFT JOIN totals t USING (seller_id) LEFT JOIN falls f USING (seller_id)""",
    totals=f"""
        SELECT seller_id, {sum_money()} AS revenue, count(DISTINCT {_MONTH_INDEX}) AS months,
               {percent_of_rows("status = 'cancelled'")} AS cancel_pct,
               max(sale_date) FILTER ({COMPLETED}) AS last_sale
        FROM sales GROUP BY ALL""",
    falls=f"""
        SELECT seller_id, count(*) AS months FROM ({SELLER_MONTHS})
        WHERE revenue < prev1 AND prev1 < prev2 GROUP BY ALL""",
)

SELLER_MOM_CALENDAR = build_statement(
    """
    SELECT c.seller_id, (c.m // 12)::INTEGER AS ref_year, (c.m % 12 + 1)::INTEGER AS ref_month,
           coalesce(e.total, 0)::DOUBLE AS revenue,
           100 * (coalesce(e.total, 0) - a.total) / nullif(a.total, 0) AS mom_pct,
           100 * (coalesce(e.total, 0) - b.total) / nullif(b.total, 0) AS yoy_pct
    FROM calendar c
    LEFT JOIN earned e ON e.seller_id = c.seller_id AND e.m = c.m
    LEFT JOIN earned a ON a.seller_id = c.seller_id AND a.m = c.m - 1
    LEFT JOIN earned b ON b.seller_id = c.seller_id AND b.m = c.m - 12""",
    earned=f"SELECT seller_id, {_MONTH_INDEX} AS m, {sum_money()} AS total FROM completed GROUP BY ALL",
    calendar="""
        SELECT seller_id, unnest(generate_series(min(m), max(m))) AS m
        FROM earned GROUP BY seller_id""",
)

SELLER_COHORT_RETENTION = build_statement(
    """
    SELECT printf('%04d-%02d', started // 12, started % 12 + 1) AS cohort,
           m - started AS months_since, count(*) AS active_sellers, cohort_sellers,
           count(*) / cohort_sellers AS retention
    FROM active JOIN starts USING (seller_id) GROUP BY started, m, cohort_sellers""",
    active=f"SELECT DISTINCT seller_id, {_MONTH_INDEX} AS m FROM sales",
    starts="""
        SELECT seller_id, min(m) AS started, count(*) OVER (PARTITION BY min(m)) AS cohort_sellers
        FROM active GROUP BY seller_id""",
)

TOP_PRODUCTS_BY_STATE = build_statement(f"""
    SELECT state, ref_year, ref_month,
           (row_number() OVER (PARTITION BY state, ref_year, ref_month
                               ORDER BY revenue DESC, product_id))::INTEGER AS place,
           product_id, product_name, revenue
    FROM (SELECT state, ref_year, ref_month, product_id, product_name,
                 {sum_money()}::DOUBLE AS revenue
          FROM gold WHERE {COMPLETED} GROUP BY ALL)
    QUALIFY place <= 5""")

PRODUCT_ABC_CLASSES = build_statement(
    """
    SELECT product_id, earned::DOUBLE AS revenue, place,
           so_far / nullif(total, 0) AS cumulative_share,
           CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
                WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
                ELSE 'C'
           END AS abc_class
    FROM ranked""",
    ranked=f"""
        SELECT *, row_number() OVER ranking AS place, sum(earned) OVER ranking AS so_far,
               sum(earned) OVER () AS total
        FROM (SELECT product_id, {sum_money()} AS earned FROM completed GROUP BY ALL)
        WINDOW ranking AS (ORDER BY earned DESC, product_id)""",
)


def _filter_frequent_itemsets(candidates_sql: str) -> str:
    return f"SELECT * FROM ({candidates_sql}) QUALIFY count(*) OVER (PARTITION BY basket) >= 10"


def _extend_itemsets(itemsets_cte: str) -> str:
    return _filter_frequent_itemsets(f"""
        SELECT seller_id, order_id, s.basket || i.basket AS basket
        FROM {itemsets_cte} s JOIN singles i USING (seller_id, order_id)
        WHERE i.basket[1] > s.basket[-1]""")


FREQUENT_PRODUCT_SETS = build_statement(
    """
    SELECT array_to_string(basket, ',') AS products, len(basket)::INTEGER AS set_size,
           count(*) AS orders
    FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY basket""",
    singles=_filter_frequent_itemsets(
        "SELECT DISTINCT seller_id, order_id, [product_id] AS basket FROM completed"
    ),
    pairs=_extend_itemsets("singles"),
    triples=_extend_itemsets("pairs"),
    quadruples=_extend_itemsets("triples"),
)
