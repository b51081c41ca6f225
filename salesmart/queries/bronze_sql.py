"""DuckDB SQL for the landing file and bronze load reports."""

from salesmart.columns import SALE_COLUMNS
from salesmart.queries.inputs_sql import (
    SALE_KEY,
    sum_money,
    build_statement,
    parse_bronze,
    with_ctes,
)

_REQUIRED_COLUMNS = (
    "['amount', 'order_id', 'product_id', 'quantity', 'sale_date', 'status']"
)
_FILE_NAME_PATTERN = r"'^([0-9]+)_([0-9]{4})_(0[1-9]|1[0-2])_sales(?s:.*)\.csv$'"

# The non-blank lines of the landing files, numbered from 1 and split into fields.
LANDING_LINES = r"""
    SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY place) AS number,
           [regexp_replace(field, '^"(.*)"$', '\1')
            FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM (SELECT file_name,
                       regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                           AS lines
                FROM landing_files))
    WHERE regexp_matches(line, '\S')"""

# Each landing file's seller id and period (parsed from its name), header and routing outcome.
ROUTED_FILES = f"""
    SELECT f.file_name, coalesce(h.line, '') AS header, coalesce(h.fields, []) AS names,
           [name FOR name IN {_REQUIRED_COLUMNS} IF NOT list_contains(coalesce(h.fields, []), name)]
               AS missing,
           TRY_CAST(regexp_extract(f.file_name, {_FILE_NAME_PATTERN}, 1) AS BIGINT) AS seller_id,
           if(seller_id IS NULL, NULL, regexp_extract(f.file_name, {_FILE_NAME_PATTERN}, 2))::INTEGER
               AS ref_year,
           if(seller_id IS NULL, NULL, regexp_extract(f.file_name, {_FILE_NAME_PATTERN}, 3))::INTEGER
               AS ref_month,
           CASE WHEN f.file_name NOT LIKE '%.csv'
                  OR f.file_name IN ('dim_seller.csv', 'dim_product.csv') THEN 'ignored'
                WHEN seller_id IS NULL THEN 'invalid_filename_pattern'
                WHEN f.content IS NULL THEN 'read_error'
                WHEN len(missing) > 0 THEN 'missing_required_columns'
                ELSE 'valid'
           END AS outcome
    FROM landing_files f
    LEFT JOIN ({LANDING_LINES}) h ON h.file_name = f.file_name AND h.number = 1"""

_SALE_COLUMN_EXPRS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in SALE_COLUMNS
)

# Bronze rows parsed from the valid landing files.
LANDING_ROWS = f"""
    SELECT {_SALE_COLUMN_EXPRS}, seller_id AS _seller_id, ref_year AS _ref_year, ref_month AS _ref_month,
           file_name AS _source_file, now() AS _bronze_ts
    FROM ({ROUTED_FILES}) JOIN ({LANDING_LINES}) USING (file_name)
    WHERE outcome = 'valid' AND number > 1"""

SKIPPED_REVISIONS = build_statement(
    f"""
    SELECT source_file AS file_name, count(*) FILTER (change = 0) AS unchanged_sales,
           count(*) FILTER (change = 1) AS added_sales,
           count(*) FILTER (change = -1) AS withdrawn_sales,
           {sum_money("money * change")}::DOUBLE AS revenue_change
    FROM (SELECT *, 0 AS change FROM (FROM delivered INTERSECT FROM kept)
          UNION ALL SELECT *, 1 FROM (FROM delivered EXCEPT FROM kept)
          UNION ALL SELECT *, -1 FROM (FROM kept EXCEPT FROM delivered))
    WHERE source_file IN (SELECT file_name FROM ({ROUTED_FILES}) WHERE outcome = 'valid')
      AND source_file IN (SELECT filename FROM ingest_ledger)
    GROUP BY source_file HAVING bool_or(change <> 0)""",
    kept=f"SELECT source_file, {SALE_KEY}, money FROM valid",
    delivered=f"""
        SELECT source_file, {SALE_KEY}, money
        FROM ({parse_bronze(f"({LANDING_ROWS})")}) WHERE reason IS NULL""",
)

BRONZE_PROFILE = """
    SELECT _seller_id, _ref_year, _ref_month, count(*) AS total_rows
    FROM bronze_sales GROUP BY ALL"""

LANDING_HEADER_DRIFT = f"""
    SELECT header, count(*) AS files, count(DISTINCT seller_id) AS sellers,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           coalesce(array_to_string(list_sort(list_distinct(
               [name FOR name IN names IF NOT list_contains({_REQUIRED_COLUMNS} || ['discount', ''], name)]
           )), ','), '') AS extra_columns,
           list_contains(names, 'discount') AS has_discount
    FROM ({ROUTED_FILES}) WHERE outcome IN ('valid', 'missing_required_columns')
    GROUP BY header, names, missing"""

LEDGER_RECONCILIATION = """
    SELECT filename, count(loaded) AS bronze_rows, count(DISTINCT loaded) AS loads,
           count(row_count) AS ledger_entries, max(row_count) AS ledger_rows,
           CASE WHEN ledger_entries = 0 THEN 'not_in_ledger'
                WHEN loads > 1 THEN 'loaded_twice'
                WHEN bronze_rows <> ledger_rows THEN 'count_mismatch'
                WHEN ledger_entries > 1 THEN 'recorded_twice'
                ELSE 'ok'
           END AS verdict
    FROM (SELECT _source_file AS filename, _bronze_ts AS loaded FROM bronze_sales
          UNION ALL BY NAME SELECT filename, row_count FROM ingest_ledger)
    GROUP BY filename"""

BRONZE_REPAIR_COMPACTION = """
    SELECT _ref_year, _ref_month, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
           count(DISTINCT _source_file) AS source_files,
           count(DISTINCT _source_file) FILTER (NOT kept) AS repaired_files
    FROM (SELECT *, _bronze_ts = min(_bronze_ts) OVER (PARTITION BY _source_file) AS kept
          FROM bronze_sales)
    GROUP BY ALL"""

REJECTED_FILES_BACKLOG = with_ctes(
    """
    SELECT *, (SELECT min(TRY_CAST(processed_at AS TIMESTAMP)) FROM ingest_ledger
               WHERE filename = file_name AND TRY_CAST(processed_at AS TIMESTAMP) > last_rejected
              ) AS recovered_at
    FROM files""",
    rejections="""
        SELECT DISTINCT string_split(filename, '/')[-1] AS file_name, rejection_reason AS reason,
               TRY_CAST(rejected_at AS TIMESTAMP) AS moment
        FROM rejected_files WHERE moment IS NOT NULL""",
    files="""
        SELECT file_name, count(*) AS rejections, min(moment) AS first_rejected,
               max(moment) AS last_rejected,
               first(reason ORDER BY moment DESC, reason) AS last_reason
        FROM rejections GROUP BY ALL""",
)

MISSING_MONTHLY_FILES = with_ctes(
    """
    SELECT seller_id, (m // 12)::INTEGER AS ref_year, (m % 12 + 1)::INTEGER AS ref_month,
           (list_min([d FOR d IN delivered IF d > m])
            - list_max([d FOR d IN delivered IF d < m]) - 1)::INTEGER AS gap_months
    FROM (SELECT *, unnest(range(list_min(delivered), list_max(delivered))) AS m FROM deliveries)
    WHERE NOT list_contains(delivered, m)""",
    deliveries="""
        SELECT seller_id, list(ref_year * 12 + ref_month - 1) AS delivered
        FROM ingest_ledger GROUP BY ALL""",
)

DELIVERY_LAG = """
    SELECT y AS ref_year, m AS ref_month, count(*) AS files, median(days) AS median_days,
           max(days)::INTEGER AS longest_days, count(*) FILTER (days > 10) AS overdue_files,
           coalesce(sum(largest) FILTER (days > 10), 0)::BIGINT AS overdue_rows
    FROM (SELECT ref_year::INTEGER AS y, ref_month::INTEGER AS m, max(row_count) AS largest,
                 min(TRY_CAST(processed_at AS TIMESTAMP))::DATE
                     - last_day(make_date(ref_year, ref_month, 1)) AS days
          FROM ingest_ledger GROUP BY ref_year, ref_month, filename)
    WHERE days IS NOT NULL GROUP BY y, m"""

INGEST_VOLUME_ALERTS = with_ctes(
    """
    SELECT * EXCLUDE (known), if(volume > 3 * usual_volume, 'surge', 'slump') AS alert
    FROM judged WHERE known >= 3 AND (volume > 3 * usual_volume OR 3 * volume < usual_volume)""",
    volumes="""
        SELECT seller_id, ref_year::INTEGER AS ref_year, ref_month::INTEGER AS ref_month,
               sum(largest)::BIGINT AS volume
        FROM (SELECT seller_id, ref_year, ref_month, filename, max(row_count) AS largest
              FROM ingest_ledger GROUP BY ALL)
        GROUP BY ALL""",
    judged="""
        SELECT *, median(volume) OVER recent AS usual_volume, count(*) OVER recent AS known
        FROM volumes
        WINDOW recent AS (PARTITION BY seller_id ORDER BY ref_year, ref_month
                          ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)""",
)

MISFILED_COPIES = build_statement(
    """
    SELECT a.seller_id AS seller_a, a.source_file AS file_a,
           b.seller_id AS seller_b, b.source_file AS file_b, count(*) AS shared_lines,
           count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
    FROM lines a JOIN lines b USING (order_id, product_id, sale_date, quantity, amount, status)
    WHERE a.seller_id < b.seller_id
    GROUP BY ALL HAVING shared_lines >= 3 AND similarity >= 0.5""",
    lines=f"""
        SELECT *, count(*) OVER (PARTITION BY seller_id, source_file) AS size
        FROM (SELECT DISTINCT {SALE_KEY}, source_file FROM valid)""",
)

RESENT_FILE_GROUPS = build_statement(
    """
    SELECT source_file, min(other) AS group_file, count(*) AS group_size
    FROM reachable GROUP BY ALL""",
    links=f"""
        SELECT DISTINCT a.source_file, b.source_file AS other
        FROM valid a JOIN valid b USING ({SALE_KEY})""",
    reachable="""
        SELECT source_file, other FROM links
        UNION
        SELECT r.source_file, l.other FROM reachable r JOIN links l ON l.source_file = r.other""",
)
