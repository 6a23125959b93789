"""Declared schemas of the raw sources, as the jobs receive them.

Column names keep the source's case: upper case for the database extracts, the
XML customer files and the staff workbook; lower case for the two pipe-delimited
text files.  Declaring the schema saves an inference pass over every source.
"""

from __future__ import annotations

from pyspark.sql import types as T

BILLING = T.StructType(
    [
        T.StructField("BILLING_ID", T.LongType()),
        T.StructField("REGION", T.StringType()),
        T.StructField("BRANCH_ID", T.IntegerType()),
        T.StructField("DATE", T.TimestampNTZType()),
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("EMPLOYEE_ID", T.LongType()),
    ]
)

BILLING_DETAIL = T.StructType(
    [
        T.StructField("BILLING_ID", T.LongType()),
        T.StructField("PRODUCT_ID", T.LongType()),
        T.StructField("QUANTITY", T.LongType()),
    ]
)

PRICES = T.StructType(
    [
        T.StructField("PRODUCT_ID", T.LongType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("PRICE", T.DecimalType(12, 2)),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("package", T.StringType()),
    ]
)

CUSTOMERS_RETAIL = T.StructType(
    [
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("FULL_NAME", T.StringType()),
        T.StructField("BIRTH_DATE", T.StringType()),
        T.StructField("EMAIL", T.StringType()),
        T.StructField("PHONE", T.StringType()),
    ]
)

CUSTOMERS_WHOLESALE = T.StructType(
    [
        T.StructField("CUSTOMER_ID", T.LongType()),
        T.StructField("FULL_NAME", T.StringType()),
        T.StructField("TAX_ID", T.StringType()),
        T.StructField("BIRTH_DATE", T.StringType()),
        T.StructField("CREDIT_LIMIT", T.DecimalType(12, 2)),
    ]
)

# The staff workbook's seven columns, named by position whatever the header says.
EMPLOYEE_COLUMNS = [
    "EMPLOYEE_ID",
    "FULL_NAME",
    "CATEGORY",
    "EMPLOYMENT_DATE",
    "BIRTH_DATE",
    "EDUCATION_LEVEL",
    "GENDER",
]

EMPLOYEES = T.StructType(
    [T.StructField("EMPLOYEE_ID", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in EMPLOYEE_COLUMNS[1:]]
)

# The geography list's supplied column names.
REGION_COLUMNS = ["region", "state", "city", "id"]

REGIONS = T.StructType([T.StructField(name, T.StringType()) for name in REGION_COLUMNS])

# The product catalog's supplied column names.
PRODUCT_COLUMNS = ["product_id", "detail", "package"]

BRANCHES = T.StructType([T.StructField("BRANCH_ID", T.LongType()), T.StructField("CITY_ID", T.StringType())])

# The log of corrected invoices: the greatest change number of a line decides.
LINE_CHANGES = T.StructType(
    [
        T.StructField("CHANGE_ID", T.LongType()),
        T.StructField("BILLING_ID", T.LongType()),
        T.StructField("LINE_NO", T.LongType()),
        T.StructField("DELETED", T.BooleanType()),
        T.StructField("PRODUCT_ID", T.LongType()),
        T.StructField("QUANTITY", T.LongType()),
    ]
)

# The sources that every extract has.
RAW = {
    "billing": BILLING,
    "billing_detail": BILLING_DETAIL,
    "prices": PRICES,
    "products": PRODUCTS,
    "customers_retail": CUSTOMERS_RETAIL,
    "customers_wholesale": CUSTOMERS_WHOLESALE,
    "employees": EMPLOYEES,
    "regions": REGIONS,
}

# All tables, with those that only some jobs read.
TABLES = RAW | {"branches": BRANCHES, "line_changes": LINE_CHANGES}
