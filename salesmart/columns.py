"""Column lists and value domains shared by all layers."""

# A sales file is only loaded if its header contains all of these columns.
REQUIRED_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "amount",
    "status",
    "sale_date",
)

# String columns that are always in the bronze schema, even if a source file omits them.
SALE_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "amount",
    "discount",
    "status",
    "sale_date",
)

# Source file metadata recorded on each bronze row.
FILE_COLUMNS = ("_seller_id", "_ref_year", "_ref_month", "_source_file")
PROVENANCE_COLUMNS = (*FILE_COLUMNS, "_bronze_ts")

# Bronze column that stores a file's extra columns as a name-to-value map.
EXTRA_VALUES_COLUMN = "_extra"

# Number of the load that merged a bronze row; null if the row was only appended.
MERGED_IN_COLUMN = "_merged_in"

# Allowed status values for a valid sale.
STATUSES = ("completed", "cancelled", "pending", "refunded")

# A file's reporting month, parsed from the file name.
PERIOD = ("ref_year", "ref_month")

# Deduplication key: rows that match on all of these columns are duplicates of one sale.
SALE_KEY = (
    "order_id",
    "seller_id",
    "product_id",
    "sale_date",
    "quantity",
    "amount",
    "status",
)

# Sales that share this key are versions of the same order line.
BUSINESS_KEY = ("order_id", "product_id", "seller_id")

# Sellers assign their own order ids, so order_id is only unique within a seller.
ORDER_KEY = ("seller_id", "order_id")

SILVER_COLUMNS = (
    "order_id",
    "seller_id",
    "product_id",
    "sale_date",
    "quantity",
    "amount",
    "discount",
    "status",
    *PERIOD,
    "seller_registered",
    "product_registered",
    "late_arriving",
    "source_file",
)
GOLD_COLUMNS = (
    *SILVER_COLUMNS,
    "state",
    "product_name",
    "category",
    "net_amount",
    "year_month",
)
