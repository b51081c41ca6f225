"""DuckDB SQL equivalents of the quality gate queries."""

from salesmart.queries.inputs_sql import (
    COMPLETED,
    IMPLAUSIBLE_DATE,
    sum_money,
    rounded_ratio,
    percent_of_rows,
    build_statement,
    with_ctes,
)

_CANCEL_PCT = percent_of_rows("status = 'cancelled'")

STANDARD_CHECKS = f"""
    SELECT check_name, result::DOUBLE AS result, threshold::DOUBLE AS threshold,
           CASE WHEN c.result IS NULL THEN 'ERROR'
                WHEN if(is_floor, c.result >= c.threshold, c.result <= c.threshold) THEN 'PASS'
                WHEN check_name = 'sale_dates_in_valid_range' THEN 'WARN'
                ELSE 'FAIL CRITICAL'
           END AS status
    FROM (
        SELECT 'min_rows_gold_fact_sales', 100, true, count(*) FROM silver
        UNION ALL SELECT 'cancel_rate_below_threshold', 60, false, {_CANCEL_PCT} FROM silver
        UNION ALL SELECT 'no_null_or_negative_amount', 0, false,
                         count(*) FILTER (amount > 0 IS NOT TRUE) FROM silver
        UNION ALL SELECT 'registered_sellers_coverage_pct', 70, true,
                         {percent_of_rows("seller_registered")} FROM silver
        UNION ALL SELECT 'sale_dates_in_valid_range', 0, false,
                         count(*) FILTER {IMPLAUSIBLE_DATE} FROM silver
        UNION ALL SELECT 'dim_seller_not_empty', 1, true, count(*) FROM dim_seller
        UNION ALL SELECT 'dim_product_not_empty', 1, true, count(*) FROM dim_product
    ) c(check_name, threshold, is_floor, result)"""

SALES_SUMMARY = f"""
    SELECT count(*) AS total_records, count(DISTINCT seller_id) AS distinct_sellers,
           count(DISTINCT product_id) AS distinct_products,
           min(sale_date) AS earliest_sale, max(sale_date) AS latest_sale,
           if(count(*) > 0, {sum_money()}, NULL)::DOUBLE AS total_revenue,
           {rounded_ratio(f"sum(money) FILTER ({COMPLETED})", f"count(*) FILTER ({COMPLETED})")}
               AS avg_ticket,
           {_CANCEL_PCT} AS cancel_pct
    FROM sales"""

QUALITY_MONITOR = build_statement(STANDARD_CHECKS)

RUN_METRICS = build_statement(SALES_SUMMARY)

DECLARED_CHECKS = with_ctes(
    """
    SELECT rule_name, metric, result, threshold,
           CASE WHEN holds IS NULL OR isnan(threshold) THEN 'ERROR'
                WHEN holds THEN 'PASS'
                WHEN critical IS FALSE THEN 'WARN'
                ELSE 'FAIL CRITICAL'
           END AS status,
           status IN ('ERROR', 'FAIL CRITICAL') AS aborts
    FROM compared""",
    measured=f"""
        SELECT unnest(['row_count', 'distinct_sellers', 'cancel_pct', 'registered_seller_pct',
                       'registered_product_pct', 'late_pct']) AS metric,
               unnest([count(*), count(DISTINCT seller_id), {_CANCEL_PCT},
                       {percent_of_rows("seller_registered")}, {percent_of_rows("product_registered")},
                       {percent_of_rows("late_arriving")}]) AS result
        FROM silver""",
    compared="""
        SELECT *, CASE coalesce(comparison, '>=')
                      WHEN '>=' THEN result >= threshold WHEN '<=' THEN result <= threshold
                      WHEN '>' THEN result > threshold WHEN '<' THEN result < threshold
                      WHEN '==' THEN result = threshold WHEN '!=' THEN result <> threshold
                  END AS holds
        FROM quality_rules LEFT JOIN measured USING (metric)""",
)

QUALITY_RULES_GATE = build_statement(f"FROM ({DECLARED_CHECKS})")

SELLER_QUALITY_GATE = build_statement(f"""
    SELECT seller_id, count(*) AS sale_rows, {_CANCEL_PCT} AS cancel_pct,
           bool_and(seller_registered) AS registered,
           count(*) FILTER {IMPLAUSIBLE_DATE} AS out_of_range_rows,
           CASE WHEN cancel_pct > 60 OR NOT registered THEN 'FAIL CRITICAL'
                WHEN out_of_range_rows > 0 THEN 'WARN'
                ELSE 'PASS'
           END AS status
    FROM silver GROUP BY seller_id""")
