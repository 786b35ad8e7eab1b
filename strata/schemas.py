"""Table specifications of the raw, cleansed and published layers.

Each raw table is described once: its column names in file order, their
Spark types and, for text columns, the declared maximum length.  The extract
parser, the length guards of the cleansed load and the row schemas of the
streaming ingest are all derived from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # 'text', 'int', 'bigint', 'date' or 'timestamp'
    length: int | None = None  # declared maximum length of a text column

    @property
    def spark_type(self) -> T.DataType:
        return _KIND_TYPES[self.kind]


_KIND_TYPES = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    file_name: str  # name of the extract file that feeds the table
    columns: tuple[Column, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])


def _text(name: str, length: int = 50) -> Column:
    return Column(name, "text", length)


# Raw layer: the six source extracts, in the order the raw load processes them.
CRM_CUST_INFO = TableSpec(
    "crm_cust_info",
    "cust_info.csv",
    (
        Column("cst_id", "bigint"),
        _text("cst_key"),
        _text("cst_firstname"),
        _text("cst_lastname"),
        _text("cst_marital_status"),
        _text("cst_gndr"),
        Column("cst_create_date", "timestamp"),
    ),
)

CRM_PRD_INFO = TableSpec(
    "crm_prd_info",
    "prd_info.csv",
    (
        Column("prd_id", "bigint"),
        _text("prd_key"),
        _text("prd_nm", 100),
        Column("prd_cost", "int"),
        _text("prd_line", 10),
        Column("prd_start_dt", "timestamp"),
        Column("prd_end_dt", "timestamp"),
    ),
)

CRM_SALES_DETAILS = TableSpec(
    "crm_sales_details",
    "sales_details.csv",
    (
        _text("sls_ord_num", 20),
        _text("sls_prd_key"),
        Column("sls_cust_id", "bigint"),
        _text("sls_order_dt", 20),
        _text("sls_ship_dt", 20),
        _text("sls_due_dt", 20),
        Column("sls_sales", "int"),
        Column("sls_quantity", "int"),
        Column("sls_price", "int"),
    ),
)

ERP_CUST_AZ12 = TableSpec(
    "erp_cust_az12",
    "CUST_AZ12.csv",
    (_text("cid"), Column("bdate", "date"), _text("gen")),
)

ERP_LOC_A101 = TableSpec("erp_loc_a101", "LOC_A101.csv", (_text("cid"), _text("cntry")))

ERP_PX_CAT_G1V2 = TableSpec(
    "erp_px_cat_g1v2",
    "PX_CAT_G1V2.csv",
    (_text("id"), _text("cat"), _text("subcat"), _text("maintenance")),
)

RAW_TABLES: tuple[TableSpec, ...] = (
    CRM_CUST_INFO,
    CRM_PRD_INFO,
    CRM_SALES_DETAILS,
    ERP_CUST_AZ12,
    ERP_LOC_A101,
    ERP_PX_CAT_G1V2,
)

RAW_BY_NAME = {t.name: t for t in RAW_TABLES}

# Cleansed layer: declared text lengths that the cleansed load guards before
# it overwrites a table.  Every other text column is limited to 50 characters.
CLEANSED_TEXT_LIMITS = {("crm_prd_info", "prd_nm"): 100, ("crm_sales_details", "sls_ord_num"): 20}
DEFAULT_TEXT_LIMIT = 50

# Cleansed column lists, keyed by the raw table each is cleansed from.
CLEANSED_COLUMNS = {
    "crm_cust_info": [
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    ],
    "crm_prd_info": [
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
    ],
    "crm_sales_details": CRM_SALES_DETAILS.column_names,
    "erp_cust_az12": ERP_CUST_AZ12.column_names,
    "erp_loc_a101": ERP_LOC_A101.column_names,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2.column_names,
}

# Published layer.
DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "country", "marital_status", "gender", "birthdate", "create_date",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id",
    "category", "subcategory", "maintenance", "cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "order_number", "product_key", "customer_id", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
]
MEASURES = ("sales_amount", "quantity", "price")
