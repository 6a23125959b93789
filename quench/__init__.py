"""quench: a PySpark data mart for a drinks seller's sales.

The library extracts the seller's raw sources (invoice headers and lines, a dated
price list, a product catalog, two customer files, a staff workbook and a
geography list), cleans them into dimensions, joins them into sales facts and
answers the business questions with grouped reports.  Every function takes and
returns Spark DataFrames or Columns, so the same code runs on a laptop and on a
cluster; nothing is collected to the driver.

Subpackages:

* ``sources``   – readers with declared schemas (parquet, XML, delimited text,
  JDBC, workbooks).
* ``functions`` – Column expressions: trimming, package parsing, date parsing,
  ages, exact sums.
* ``operators`` – reusable DataFrame operators: grouped totals, the as-of price
  join, blocked prefix maxima, top-k, pair counting, merges, statistics.
* ``plans``     – the mart itself: dimensions, facts, reports, quality checks,
  analytics and the jobs that write the mart.
* ``streaming`` – Structured Streaming jobs over arriving invoices.
"""

__version__ = "0.1.0"
