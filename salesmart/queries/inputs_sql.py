"""DuckDB SQL helpers and base CTEs for the queries, with the input tables as views."""

_WHITE_SPACE = r"[ \t\n\v\f\r]*"

SALE_KEY = "order_id, seller_id, product_id, sale_date, quantity, amount, status"
BUSINESS_KEY = "order_id, product_id, seller_id"
COMPLETED = "status = 'completed'"
IMPLAUSIBLE_DATE = "(sale_date < DATE '2020-01-01' OR sale_date > DATE '2030-12-31')"


def _extract_and_cast(expr: str, pattern: str, data_type: str) -> str:
    anchored_pattern = f"^{_WHITE_SPACE}({pattern}){_WHITE_SPACE}$"
    return f"TRY_CAST(regexp_extract({expr}, '{anchored_pattern}', 1) AS {data_type})"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    return _extract_and_cast(expr, "[+-]?[0-9]+", data_type)


def parse_number(expr: str, data_type: str = "DOUBLE") -> str:
    """Return SQL that parses a string as a finite number, yielding null if it is invalid."""
    value = _extract_and_cast(
        expr, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", data_type
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def sum_money(expr: str = "money", where: str = COMPLETED) -> str:
    """Return SQL for the exact sum over rows matching ``where``, rounded, or 0 if none match."""
    return f"round(coalesce(sum({expr}) FILTER ({where}), 0), 2)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded half away from zero using integer arithmetic."""
    dividend, divisor = (
        f"(({operand}) * 100000000)::HUGEINT" for operand in (numerator, denominator)
    )
    return f"(sign({dividend}) * ((abs({dividend}) * 200 + {divisor}) // nullif(2 * {divisor}, 0)) / 100)"


def percent_of_rows(condition: str) -> str:
    """Return a SQL aggregate for the rounded percentage of rows matching ``condition``."""
    return rounded_ratio(f"100 * count(*) FILTER ({condition})", "count(*)")


def to_title_case(expr: str) -> str:
    """Return SQL that trims spaces and title-cases each space-delimited word."""
    words = f"string_split(lower(trim({expr}, ' ')), ' ')"
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN {words}], ' ')"


def parse_bronze(bronze: str) -> str:
    """Return a query that casts all bronze rows and sets a rejection ``reason`` on invalid ones."""
    return f"""
        SELECT *,
               CASE WHEN order_id IS NULL THEN 'missing_order_id'
                    WHEN product_id IS NULL THEN 'bad_product_id'
                    WHEN sale_date IS NULL THEN 'bad_sale_date'
                    WHEN amount > 0 IS NOT TRUE THEN 'bad_amount'
                    WHEN quantity > 0 IS NOT TRUE THEN 'bad_quantity'
                    WHEN status IN ('completed', 'cancelled', 'pending', 'refunded') IS NOT TRUE
                        THEN 'bad_status'
               END AS reason,
               year(sale_date) <> ref_year OR month(sale_date) <> ref_month AS late_arriving
        FROM (
            SELECT b.order_id, b._seller_id AS seller_id, {parse_integer("b.product_id")} AS product_id,
                   CASE WHEN regexp_full_match(b.sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         AND b.sale_date >= '0001' THEN TRY_CAST(b.sale_date AS DATE)
                   END AS sale_date,
                   {parse_integer("b.quantity", "INTEGER")} AS quantity,
                   {parse_number("b.amount")} AS amount, {parse_number("b.discount")} AS discount,
                   {parse_number("b.amount", "DECIMAL(28, 10)")} AS money,
                   coalesce({parse_number("b.discount", "DECIMAL(28, 10)")}, 0) AS money_off,
                   lower(trim(b.status, ' ')) AS status,
                   b._ref_year AS ref_year, b._ref_month AS ref_month,
                   b._source_file AS source_file, {to_utc("b._bronze_ts")} AS loaded_at, b AS raw
            FROM {bronze} b
        )"""


def add_registration_flags(sales_table: str) -> str:
    """Return a query that adds seller and product registration flags to typed sales."""
    return f"""
        SELECT *, seller_id IN (SELECT seller_id FROM sellers) AS seller_registered,
               product_id IN (SELECT product_id FROM products) AS product_registered
        FROM {sales_table}"""


def standardise_sellers(register_table: str) -> str:
    """Return a query that standardises the names and states in a seller register."""
    return f"""
        SELECT * REPLACE ({to_title_case("seller_name")} AS seller_name,
                          upper(trim(state, ' ')) AS state)
        FROM {register_table}"""


def build_statement(query: str, bronze: str = "bronze_sales", **ctes: str) -> str:
    """Prefix ``query`` with the layer CTEs built on ``bronze``; ``ctes`` extend or override them."""
    layer_ctes = {
        "typed": parse_bronze(bronze),
        "valid": "SELECT * FROM typed WHERE reason IS NULL",
        "sales": f"""
            SELECT * FROM valid
            QUALIFY row_number() OVER (
                PARTITION BY {SALE_KEY}
                ORDER BY source_file, discount DESC NULLS LAST, ref_year, ref_month) = 1""",
        "completed": f"SELECT * FROM sales WHERE {COMPLETED}",
        "seller_entries": standardise_sellers("seller_register"),
        "product_entries": f"""
            SELECT {parse_integer("r.product_id")} AS product_id,
                   {to_title_case("r.product_name")} AS product_name,
                   {to_title_case("r.category")} AS category
            FROM product_register r""",
        "sellers": """
            SELECT DISTINCT ON (seller_id) * FROM seller_entries WHERE seller_id IS NOT NULL
            ORDER BY seller_id, seller_name NULLS LAST, state NULLS LAST""",
        "products": """
            SELECT DISTINCT ON (product_id) * FROM product_entries WHERE product_id IS NOT NULL
            ORDER BY product_id, product_name NULLS LAST, category NULLS LAST""",
        "silver": add_registration_flags("sales"),
        "dim_seller": """
            SELECT *, false AS is_unregistered FROM sellers
            UNION SELECT seller_id, 'Unknown', NULL, true
                  FROM silver WHERE NOT seller_registered""",
        "dim_product": """
            SELECT *, false AS is_unregistered FROM products
            UNION SELECT product_id, 'Unknown', 'Unknown', true
                  FROM silver WHERE NOT product_registered""",
        "gold": """
            SELECT *, amount - coalesce(discount, 0) AS net_amount,
                   left(sale_date::VARCHAR, 7) AS year_month
            FROM silver LEFT JOIN sellers USING (seller_id)
                        LEFT JOIN products USING (product_id)""",
    }
    return with_ctes(query, **(layer_ctes | ctes))


def strip_layer_ctes(statement: str) -> str:
    """Strip the default ``build_statement`` CTEs so the query can run against other layers."""
    return statement.removeprefix(build_statement(""))


def with_ctes(query: str, **ctes: str) -> str:
    """Prefix ``query`` with a WITH clause that defines ``ctes``."""
    definitions = ",\n".join(
        f"{name} AS ({subquery})" for name, subquery in ctes.items()
    )
    return f"WITH RECURSIVE {definitions}\n{query}"
