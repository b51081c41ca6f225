"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from salesmart.queries.inputs_sql import (
    BUSINESS_KEY,
    COMPLETED,
    SALE_KEY,
    sum_money,
    rounded_ratio,
    build_statement,
    to_utc,
)

_VALID_ROWS = "count(*) FILTER (reason IS NULL)"
_CANCELLED_ROWS = "count(*) FILTER (reason IS NULL AND status = 'cancelled')"

# Which duplicate arrives first is nondeterministic, so discount and source_file are omitted.
FLAGGED_SALES = build_statement(
    f"SELECT {SALE_KEY}, seller_registered, product_registered FROM silver"
)

STREAM_SILVER_UPSERT = build_statement(
    f"""
    SELECT {BUSINESS_KEY}, sale_date, quantity, amount, discount, status, source_file, loaded_at
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY {BUSINESS_KEY}
        ORDER BY loaded_at DESC, source_file DESC, sale_date DESC, status DESC, amount DESC,
                 quantity DESC, discount DESC NULLS LAST) = 1""",
    bronze="(FROM bronze_sales UNION ALL FROM bronze_increment)",
)

STREAM_REVENUE_BY_STATE = build_statement(f"""
    SELECT year_month, state, count(*) AS total_orders, {sum_money()}::DOUBLE AS total_revenue
    FROM gold WHERE {COMPLETED} GROUP BY ALL""")

STREAM_SELLER_ACTIVITY = build_statement(
    """
    SELECT seller_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
           count(*) AS sale_days
    FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY seller_id ORDER BY sale_date)
                    AS spell
          FROM gaps)
    GROUP BY seller_id, spell""",
    gaps="""
        SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY seller_id ORDER BY sale_date) AS gap
        FROM (SELECT DISTINCT seller_id, sale_date FROM completed)""",
)

STREAM_INGEST_MONITOR = build_statement(f"""
    SELECT loaded_at::DATE AS load_day, count(*) AS bronze_rows, count(reason) AS rejected_rows,
           count(*) FILTER (reason IS NULL AND late_arriving) AS late_rows,
           {rounded_ratio(f"100 * {_CANCELLED_ROWS}", _VALID_ROWS)} AS cancel_pct,
           {_VALID_ROWS} < 100 OR coalesce(cancel_pct > 60, false) AS alert
    FROM typed GROUP BY load_day""")

STREAM_LOAD_CONFIRMATION = f"""
    SELECT source_file, loaded_at, min(recorded_at) AS confirmed_at
    FROM (SELECT DISTINCT _source_file AS source_file, {to_utc("_bronze_ts")} AS loaded_at
          FROM bronze_sales)
    LEFT JOIN (SELECT filename, TRY_CAST(processed_at AS TIMESTAMP) AS recorded_at
               FROM ingest_ledger)
        ON filename = source_file
       AND recorded_at BETWEEN loaded_at AND loaded_at + INTERVAL 10 MINUTE
    GROUP BY ALL"""
