"""DuckDB SQL equivalents of the silver layer queries and reports."""

from salesmart.queries.inputs_sql import (
    BUSINESS_KEY,
    COMPLETED,
    SALE_KEY,
    add_registration_flags,
    sum_money,
    rounded_ratio,
    build_statement,
    parse_bronze,
)

SILVER_COLUMNS = """
    order_id, seller_id, product_id, sale_date, quantity, amount, discount, status, ref_year,
    ref_month, seller_registered, product_registered, late_arriving, source_file"""


def build_merge_ctes(batch_table: str) -> dict[str, str]:
    """Build CTEs for a batch's latest valid row per business key and the merged silver fact."""
    return {
        "winners": f"""
            SELECT * FROM ({parse_bronze(batch_table)}) WHERE reason IS NULL
            QUALIFY row_number() OVER (
                PARTITION BY {BUSINESS_KEY}
                ORDER BY ref_year DESC, ref_month DESC, source_file DESC, sale_date DESC,
                         status DESC, amount DESC, quantity DESC, discount DESC NULLS LAST) = 1""",
        "merged": f"""
            SELECT * EXCLUDE (raw) FROM silver ANTI JOIN winners USING ({BUSINESS_KEY})
            UNION ALL SELECT * EXCLUDE (raw) FROM ({add_registration_flags("winners")})""",
    }


MERGE_CTES = build_merge_ctes("bronze_increment")

_MEMBER_CTES = {
    "member_sales": """
        SELECT 'seller' AS kind, seller_id AS member_id, * FROM sales
        UNION ALL SELECT 'product', product_id, * FROM sales""",
    "member_entries": """
        SELECT 'seller' AS kind, seller_id AS member_id, [seller_name, state] AS variant
        FROM seller_entries
        UNION ALL SELECT 'product', product_id, [product_name, category] FROM product_entries""",
}

_PERIOD_TOTALS = f"""
    SELECT ref_year, ref_month, count(*) AS sales, {sum_money()}::DOUBLE AS revenue
    FROM sales GROUP BY ALL"""

_EARLIER_LOADS = (
    "(FROM bronze_sales WHERE _bronze_ts < TIMESTAMPTZ '2025-10-05 00:00:00+00')"
)

SILVER_SALES_REFRESH = build_statement(f"SELECT {SILVER_COLUMNS} FROM silver")

SILVER_SALES_UPSERT = build_statement(
    f"SELECT {SILVER_COLUMNS} FROM merged", **MERGE_CTES
)

SILVER_UPSERT_CHANGES = build_statement(
    f"""
    SELECT {BUSINESS_KEY},
           CASE WHEN count(t.status) = 0 THEN 'inserted'
                WHEN count(*) = 1 AND bool_and(
                    t.sale_date = w.sale_date AND t.quantity = w.quantity AND t.amount = w.amount
                    AND t.status = w.status AND t.discount IS NOT DISTINCT FROM w.discount
                ) THEN 'replayed'
                ELSE 'updated'
           END AS outcome,
           count(t.status) AS replaced_rows, w.status AS new_status,
           {sum_money("t.money", f"t.{COMPLETED}")}::DOUBLE AS old_revenue,
           if(w.{COMPLETED}, round(w.money, 2), 0)::DOUBLE AS new_revenue
    FROM winners w LEFT JOIN sales t USING ({BUSINESS_KEY})
    GROUP BY {BUSINESS_KEY}, w.status, w.money""",
    **MERGE_CTES,
)

SILVER_AS_OF_REBUILD = f"""
    SELECT ref_year, ref_month, coalesce(a.sales, 0) AS rows_then, coalesce(b.sales, 0) AS rows_now,
           coalesce(a.revenue, 0) AS revenue_then, coalesce(b.revenue, 0) AS revenue_now
    FROM ({build_statement(_PERIOD_TOTALS, _EARLIER_LOADS)}) a
    FULL JOIN ({build_statement(_PERIOD_TOTALS)}) b USING (ref_year, ref_month)"""

SILVER_DIM_SELLERS = build_statement("SELECT * FROM seller_entries")

SILVER_DIM_PRODUCTS = build_statement("SELECT * FROM product_entries")

SALES_QUARANTINE = build_statement("""
    SELECT raw.order_id, raw.product_id, raw.quantity, raw.amount, raw.discount, raw.status,
           raw.sale_date, seller_id, source_file, reason
    FROM typed WHERE reason IS NOT NULL""")

_REPAIRED_ROWS = r"""(
    SELECT * REPLACE (
        regexp_replace(product_id, '^SKU-', '') AS product_id,
        regexp_replace(quantity, ' ?pcs$', '') AS quantity,
        regexp_replace(regexp_replace(amount, '^R?\$', ''), '^\s*(\d+),(\d\d?)\s*$', '\1.\2')
            AS amount,
        regexp_replace(regexp_replace(sale_date, '[T ]\d\d:\d\d:\d\d$', ''),
                       '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS sale_date,
        replace(translate(lower(status), chr(9) || chr(160), '  '), 'canceled', 'cancelled')
            AS status)
    FROM (SELECT raw.* FROM typed WHERE reason IS NOT NULL))"""

RECOVERABLE_SALES = build_statement(f"""
    SELECT {SALE_KEY}, discount, ref_year, ref_month, source_file,
           count(*) OVER (PARTITION BY {SALE_KEY}) AS copies
    FROM ({parse_bronze(_REPAIRED_ROWS)}) ANTI JOIN sales USING ({SALE_KEY}) WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY {SALE_KEY}
        ORDER BY source_file, discount DESC NULLS LAST, ref_year, ref_month) = 1""")

CLEANING_FUNNEL = build_statement(
    f"""
    SELECT *, {rounded_ratio("100 * bronze_rows", "SELECT count(*) FROM typed")} AS share_pct
    FROM fates""",
    fates="""
        SELECT fate, (SELECT count(*) FROM typed WHERE reason = fate) AS bronze_rows
        FROM unnest(['missing_order_id', 'bad_product_id', 'missing_seller_id', 'bad_sale_date',
                     'bad_amount', 'bad_quantity', 'bad_status']) reasons(fate)
        UNION ALL SELECT 'duplicate', (SELECT count(*) FROM valid) - count(*) FROM sales
        UNION ALL SELECT 'late_sale', count(*) FROM sales WHERE late_arriving
        UNION ALL SELECT 'timely_sale', count(*) FROM sales WHERE NOT late_arriving""",
)

DISCOUNT_AUDIT = build_statement(f"""
    SELECT seller_id, count(*) AS sale_rows, count(*) FILTER (discount > 0) AS discounted_rows,
           count(*) FILTER (discount < 0) AS negative_discounts,
           count(*) FILTER (discount > amount) AS excessive_discounts,
           {rounded_ratio(f"100 * {sum_money('money_off')}", sum_money())} AS discount_pct,
           {sum_money("money - money_off")}::DOUBLE AS net_revenue
    FROM completed GROUP BY seller_id""")

DEDUP_MAX_DISCOUNT = build_statement(f"""
    SELECT {SALE_KEY}, discount, ref_year, ref_month, source_file,
           count(*) OVER (PARTITION BY {SALE_KEY}) AS copies
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY {SALE_KEY}
        ORDER BY discount DESC NULLS LAST, source_file, ref_year, ref_month) = 1""")

DUPLICATES_BY_FILE = build_statement(
    """
    SELECT source_file, count(*) AS bronze_rows,
           count(*) FILTER (fate = 'rejected') AS rejected_rows,
           count(*) FILTER (fate = 'within') AS repeats_within,
           count(*) FILTER (fate = 'across') AS repeats_across,
           count(*) FILTER (fate = 'kept') AS kept_rows,
           100 * (repeats_within + repeats_across) / nullif(bronze_rows - rejected_rows, 0)
               AS duplicate_pct
    FROM fates GROUP BY source_file""",
    fates=f"""
        SELECT source_file,
               CASE WHEN reason IS NOT NULL THEN 'rejected'
                    WHEN row_number() OVER (PARTITION BY {SALE_KEY}, source_file) > 1 THEN 'within'
                    WHEN source_file > min(source_file) OVER (PARTITION BY {SALE_KEY}) THEN 'across'
                    ELSE 'kept'
               END AS fate
        FROM typed""",
)

BUSINESS_KEY_CONFLICTS = build_statement(f"""
    SELECT {BUSINESS_KEY}, count(*) AS versions,
           count(*) FILTER ({COMPLETED}) AS completed_versions,
           count(DISTINCT source_file) AS files,
           string_agg(DISTINCT status, ',' ORDER BY status) AS statuses,
           min(amount) AS min_amount, max(amount) AS max_amount
    FROM sales GROUP BY ALL HAVING count(*) > 1""")

LATE_ARRIVALS = build_statement(f"""
    SELECT ref_year, ref_month,
           (12 * (ref_year - year(sale_date)) + ref_month - month(sale_date))::INTEGER
               AS months_late,
           count(*) AS late_rows, count(DISTINCT seller_id) AS sellers,
           {sum_money()}::DOUBLE AS revenue
    FROM sales WHERE late_arriving GROUP BY ALL""")

SILVER_PROFILE = build_statement(f"""
    SELECT seller_id, ref_year, ref_month, count(*) AS total_rows,
           {sum_money(where="true")}::DOUBLE AS total_revenue,
           count(*) FILTER (status = 'cancelled') AS cancelled
    FROM sales GROUP BY ALL""")

UNIT_PRICE_OUTLIERS = build_statement(f"""
    SELECT {SALE_KEY}, amount / quantity AS unit_price,
           median(amount / quantity) OVER product AS median_price
    FROM sales WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(*) OVER product >= 5
        AND (unit_price > 20 * median_price OR unit_price < median_price / 20)""")

UNREGISTERED_MEMBERS = build_statement(
    f"""
    SELECT kind, member_id, count(*) AS sale_rows, min(sale_date) AS first_sale,
           max(sale_date) AS last_sale, {sum_money()}::DOUBLE AS revenue
    FROM member_sales ANTI JOIN member_entries USING (kind, member_id) GROUP BY ALL""",
    **_MEMBER_CTES,
)

REGISTER_KEY_AUDIT = build_statement(
    """
    SELECT *, (entries - 1) * (SELECT count(*) FROM member_sales s
                               WHERE s.kind = f.kind AND s.member_id = f.member_id
                              ) AS surplus_fact_rows
    FROM (SELECT kind, member_id, count(*) AS entries, count(DISTINCT variant) AS variants
          FROM member_entries GROUP BY ALL) f
    WHERE entries > 1 OR member_id IS NULL""",
    **_MEMBER_CTES,
)
