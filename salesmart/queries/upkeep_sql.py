"""DuckDB SQL for the warehouse contents after corrections, always computed as a full rebuild."""

from salesmart.queries import answers_sql
from salesmart.queries.bronze_sql import LANDING_ROWS, ROUTED_FILES, SKIPPED_REVISIONS
from salesmart.queries.gold_sql import SELLER_LATE_REGISTRATION
from salesmart.queries.inputs_sql import (
    COMPLETED,
    SALE_KEY,
    sum_money,
    standardise_sellers,
    build_statement,
    to_utc,
    strip_layer_ctes,
)
from salesmart.queries.silver_sql import MERGE_CTES

_MERGED_SALES = build_statement(
    "SELECT * EXCLUDE (seller_registered, product_registered) FROM merged", **MERGE_CTES
)
_UPDATED_SELLERS = f"""
    SELECT seller_id, seller_name, state FROM ({SELLER_LATE_REGISTRATION})
    WHERE NOT is_unregistered"""

# Project each answer onto a common schema: member ID, year, month, label and value.
_ANSWER_COLUMNS = {
    "monthly_revenue": "NULL, ref_year, ref_month, NULL, total_revenue",
    "avg_ticket": "NULL, NULL, NULL, NULL, avg_ticket",
    "top5_products_revenue": "product_id, NULL, NULL, product_name, total_revenue",
    "top5_products_qty": "product_id, NULL, NULL, product_name, total_quantity",
    "top5_sellers": "seller_id, NULL, NULL, seller_name, total_revenue",
    "recurring_sellers": "NULL, NULL, NULL, tipo, quantidade",
    "cancel_pct": "NULL, NULL, NULL, NULL, pct_cancelados",
    "revenue_by_state": "NULL, NULL, NULL, state, total_revenue",
    "inactive_sellers": "seller_id, NULL, NULL, seller_name, days_inactive",
    "seller_mom": "seller_id, ref_year, ref_month, NULL, mom_pct",
    "consecutive_drops": "seller_id, ref_year, ref_month, NULL, revenue",
}
_ANSWERS = " UNION ALL ".join(
    f"SELECT '{name}', {columns} FROM ({strip_layer_ctes(getattr(answers_sql, name.upper()))})"
    for name, columns in _ANSWER_COLUMNS.items()
)

WAREHOUSE_ANSWERS = build_statement(
    f"""
    FROM ({_ANSWERS.replace("2025-12-31", "2026-01-31")})
        AS a(answer, member_id, ref_year, ref_month, label, value)""",
    sales=f"FROM ({_MERGED_SALES})",
)

REGISTER_CHANGE_REFRESH = build_statement(
    f"""
    SELECT {SALE_KEY}, seller_registered, product_registered,
           if(seller_registered, seller_name, 'Unknown') AS seller_name,
           state, product_name, category
    FROM gold""",
    sellers=_UPDATED_SELLERS,
)

WAREHOUSE_REBUILD = build_statement(
    f"""
    SELECT d.*, coalesce(bronze_rows, 0) AS bronze_rows, coalesce(sale_rows, 0) AS sale_rows,
           if(is_unregistered, 0, coalesce(sale_rows, 0)) AS registered_rows,
           if(sale_rows > 0, state, NULL) AS fact_state, coalesce(revenue, 0)::DOUBLE AS revenue
    FROM dim_seller d LEFT JOIN loaded USING (seller_id) LEFT JOIN sold USING (seller_id)""",
    sales=f"FROM ({_MERGED_SALES})",
    sellers=_UPDATED_SELLERS,
    loaded="""
        SELECT _seller_id AS seller_id, count(*) AS bronze_rows
        FROM (FROM bronze_sales UNION ALL BY NAME FROM bronze_increment) GROUP BY ALL""",
    sold=f"""
        SELECT seller_id, count(*) AS sale_rows, {sum_money()} AS revenue
        FROM sales GROUP BY ALL""",
)

_PERIOD_TOTALS = f"""
    FROM (SELECT ref_year, ref_month, count(*) AS loaded FROM typed GROUP BY ALL)
    LEFT JOIN (SELECT ref_year, ref_month, count(*) AS sales, {sum_money()}::DOUBLE AS revenue
               FROM sales GROUP BY ALL) USING (ref_year, ref_month)"""

REVISED_FILE_RELOAD = f"""
    WITH revised AS MATERIALIZED (
        FROM ({ROUTED_FILES}) SEMI JOIN ({SKIPPED_REVISIONS}) USING (file_name)),
    reloaded AS (
        FROM bronze_sales WHERE _source_file NOT IN (SELECT file_name FROM revised)
        UNION ALL BY NAME
        FROM ({LANDING_ROWS}) WHERE _source_file IN (SELECT file_name FROM revised))
    SELECT ref_year, ref_month, coalesce(files, 0) AS files_reloaded,
           coalesce(b.loaded, 0) AS bronze_rows,
           coalesce(a.sales, 0) AS sales_before, coalesce(b.sales, 0) AS sales_after,
           coalesce(a.revenue, 0) AS revenue_before, coalesce(b.revenue, 0) AS revenue_after
    FROM ({build_statement(_PERIOD_TOTALS)}) a
    FULL JOIN ({build_statement(_PERIOD_TOTALS, "reloaded")}) b USING (ref_year, ref_month)
    LEFT JOIN (SELECT ref_year, ref_month, count(*) AS files FROM revised GROUP BY ALL)
        USING (ref_year, ref_month)"""

SELLER_DIMENSION_HISTORY = build_statement(
    f"""
    SELECT v.*, count(sale_date) AS sale_rows,
           coalesce(sum(money) FILTER ({COMPLETED}), 0)::DOUBLE AS revenue
    FROM versions v LEFT JOIN sales s
        ON s.seller_id = v.seller_id
        AND coalesce({to_utc("valid_from")} <= sale_date, true)
        AND coalesce({to_utc("valid_to")} > sale_date, true)
    GROUP BY ALL""",
    sales=f"FROM ({_MERGED_SALES})",
    entries=f"""
        SELECT *, NULL::TIMESTAMPTZ AS valid_from FROM dim_seller
        UNION ALL (
            SELECT DISTINCT ON (seller_id, received_at)
                   seller_id, seller_name, state, false, received_at
            FROM ({standardise_sellers("seller_updates")}) WHERE seller_id IS NOT NULL
            ORDER BY seller_id, received_at, seller_name NULLS LAST, state NULLS LAST)""",
    changes="""
        FROM entries
        QUALIFY (seller_name, state, is_unregistered) IS DISTINCT FROM
            lag((seller_name, state, is_unregistered))
                OVER (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST)""",
    versions="""
        SELECT seller_id, (row_number() OVER history)::INTEGER AS version, seller_name, state,
               is_unregistered, valid_from, lead(valid_from) OVER history AS valid_to
        FROM changes WINDOW history AS (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST)""",
)
