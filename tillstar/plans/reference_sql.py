"""Reference SQL for DuckDB: independent statements of what the jobs compute,
over the exported tables registered as views under their own names
(``invoice_lines``, ``next_day_lines``). Tests run them and compare with
the Spark jobs.

DuckDB differs from Spark in three places, handled here: its ``upper``
maps ``ß`` to ``ẞ`` (Spark gives ``SS``), a double goes to a decimal
through its text so that 1.005 rounds to 1.01, and integer-valued doubles
print with a trailing ``.0``.
"""

from __future__ import annotations


def _norm(c: str) -> str:
    return f"replace(upper(trim(coalesce({c}, ''))), 'ẞ', 'SS')"


def _num(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '\\.0$', '')"


def _money(c: str) -> str:
    return f"CAST(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,4)) AS DECIMAL(18,4))"


KEPT = """
  SELECT * FROM {src}
  WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
    AND coalesce(Quantity <> 0, true)
    AND NOT (coalesce(Quantity < 0, false) AND NOT coalesce(starts_with(InvoiceNo, 'C'), false))
"""

FINGERPRINT = f"""md5(concat_ws('||',
      {_norm('InvoiceNo')}, {_norm('StockCode')}, {_norm('Description')},
      {_num('Quantity')},
      strftime(InvoiceDate, '%Y-%m-%dT%H:%M:%S'),
      CAST(CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(38,2)) AS VARCHAR),
      coalesce({_num('CustomerID')}, ''),
      {_norm('Country')}))"""

LEDGER_COLS = "unique_row_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"


def _ledger_cte(sources: list[str]) -> str:
    union = " UNION ALL ".join(f"SELECT * FROM {s}" for s in sources)
    return f"""
kept AS ({KEPT.format(src='(' + union + ')')}),
keyed AS (SELECT {FINGERPRINT} AS unique_row_id, * FROM kept),
ledger AS (
  SELECT {LEDGER_COLS} FROM keyed
  QUALIFY row_number() OVER (PARTITION BY unique_row_id ORDER BY ingest_seq DESC) = 1
)"""


LEDGER = _ledger_cte(["invoice_lines"])
TWO_DAY_LEDGER = _ledger_cte(["invoice_lines", "next_day_lines"])

STG = f"""
stg AS (
  SELECT unique_row_id AS transaction_id, InvoiceNo AS invoice_number, StockCode AS product_code,
         Description AS product_description, CAST(round_even(Quantity, 0) AS INTEGER) AS quantity,
         InvoiceDate AS invoice_date, CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(28,10)) AS unit_price,
         CAST(CustomerID AS DECIMAL(18,0)) AS customer_id, UnitPrice * Quantity AS total_amount,
         Country AS country
  FROM ledger
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST, country ASC NULLS LAST) AS BIGINT) AS customer_key,
         customer_id, country
  FROM (SELECT DISTINCT customer_id, country FROM stg)
),
dim_product AS (
  SELECT md5(concat_ws('-', coalesce(product_code, '_dbt_utils_surrogate_key_null_'),
                            coalesce(product_description, '_dbt_utils_surrogate_key_null_'),
                            coalesce({_num('CAST(unit_price AS DOUBLE)')}, '_dbt_utils_surrogate_key_null_'))) AS product_key,
         product_code, product_description, unit_price AS product_price
  FROM stg
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY invoice_date ASC NULLS LAST, transaction_id) = 1
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_number,
         rpad(monthname(d), 9, ' ') AS month_name, CAST(day(d) AS INTEGER) AS day_of_month,
         CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(dayofweek(d) AS INTEGER) AS day_of_week_number,
         rpad(dayname(d), 9, ' ') AS day_of_week_name, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM stg)
),
dim_time AS (
  SELECT DISTINCT CAST(hour(invoice_date) * 10000 + minute(invoice_date) * 100 + second(invoice_date) AS INTEGER) AS time_key,
         strftime(invoice_date, '%H:%M:%S') AS time, CAST(hour(invoice_date) AS INTEGER) AS hour,
         CAST(minute(invoice_date) AS INTEGER) AS minute, CAST(second(invoice_date) AS INTEGER) AS second,
         CASE WHEN hour(invoice_date) <= 5 THEN 'Night' WHEN hour(invoice_date) <= 10 THEN 'Morning'
              WHEN hour(invoice_date) <= 15 THEN 'Afternoon' ELSE 'Evening' END AS day_period
  FROM stg
),
fact_sales AS (
  SELECT s.transaction_id, s.invoice_number,
         CAST(year(s.invoice_date) * 10000 + month(s.invoice_date) * 100 + day(s.invoice_date) AS INTEGER) AS date_key,
         c.customer_key, p.product_key,
         CAST(hour(s.invoice_date) * 10000 + minute(s.invoice_date) * 100 + second(s.invoice_date) AS INTEGER) AS time_key,
         s.quantity, s.total_amount,
         CASE WHEN starts_with(s.invoice_number, 'C') THEN 1 ELSE 0 END AS is_return
  FROM stg s
  LEFT JOIN dim_customer c ON s.customer_id = c.customer_id
  LEFT JOIN dim_product p ON s.product_code = p.product_code
),
star AS (
  SELECT f.*, c.customer_id, c.country, d.year, d.month_number
  FROM fact_sales f
  LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN dim_date d ON f.date_key = d.date_key
)"""

REVENUE = f"CAST(sum({_money('total_amount')}) AS DECIMAL(28,4))"

CLEANED_LINES_SQL = f"WITH kept AS ({KEPT.format(src='invoice_lines')}) SELECT * FROM kept"

LINES_WITH_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)"

LINES_WITHOUT_ZERO_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE coalesce(Quantity <> 0, true)"

LINES_WITHOUT_INVALID_NEGATIVES_SQL = (
    "SELECT * FROM invoice_lines WHERE NOT (coalesce(Quantity < 0, false) "
    "AND NOT coalesce(starts_with(InvoiceNo, 'C'), false))"
)

LINE_FINGERPRINTS_SQL = f"""
WITH kept AS ({KEPT.format(src='invoice_lines')})
SELECT ingest_seq, {FINGERPRINT} AS unique_row_id FROM kept"""

LAST_COPY_SQL = f"""
WITH kept AS ({KEPT.format(src='invoice_lines')}),
keyed AS (SELECT {FINGERPRINT} AS unique_row_id, ingest_seq FROM kept)
SELECT unique_row_id, max(ingest_seq) AS ingest_seq FROM keyed GROUP BY unique_row_id"""

DUPLICATE_COPIES_SQL = f"""
WITH kept AS ({KEPT.format(src='invoice_lines')}),
keyed AS (SELECT {FINGERPRINT} AS unique_row_id, * FROM kept)
SELECT unique_row_id, count(*) AS copies, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       count(DISTINCT coalesce(Description, chr(0) || 'null')) AS description_variants
FROM keyed GROUP BY unique_row_id HAVING count(*) >= 2"""

CLEANING_COUNTS_SQL = f"""
WITH kept AS ({KEPT.format(src='invoice_lines')})
SELECT (SELECT count(*) FROM invoice_lines) AS rows_before, (SELECT count(*) FROM kept) AS rows_after,
       (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM kept) AS rows_removed"""

LOADED_INVOICE_ROWS_SQL = f"""
WITH kept AS ({KEPT.format(src='invoice_lines')})
SELECT count(InvoiceNo) AS rows_loaded FROM kept"""

DAILY_LEDGER_SQL = f"WITH {LEDGER} SELECT * FROM ledger"

TWO_DAY_LEDGER_SQL = f"WITH {TWO_DAY_LEDGER} SELECT * FROM ledger"

_WITHOUT_LAST_FILE = "next_day_lines WHERE source_file <> (SELECT max(source_file) FROM next_day_lines)"

LEDGER_WITHOUT_LAST_FILE_SQL = f"WITH {_ledger_cte(['invoice_lines', _WITHOUT_LAST_FILE])} SELECT * FROM ledger"

LEDGER_KEY_CHECK_SQL = f"""WITH {LEDGER}
SELECT count(*) AS rows, count(DISTINCT unique_row_id) AS distinct_keys,
       count(*) FILTER (WHERE unique_row_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE unique_row_id IS NULL) = 0 AND count(DISTINCT unique_row_id) = count(*) AS passed
FROM ledger"""

LEDGER_MONTHLY_REVENUE_SQL = f"""WITH {LEDGER}
SELECT CAST(year(InvoiceDate) AS INTEGER) AS year, CAST(month(InvoiceDate) AS INTEGER) AS month_number,
       CAST(sum({_money('UnitPrice * Quantity')}) AS DECIMAL(28,4)) AS revenue
FROM ledger GROUP BY ALL"""

TWO_DAY_MONTHLY_REVENUE_SQL = LEDGER_MONTHLY_REVENUE_SQL.replace(LEDGER, TWO_DAY_LEDGER)

TWO_DAY_TOTALS_SQL = f"""WITH {TWO_DAY_LEDGER}
SELECT CAST(sum({_money('UnitPrice * Quantity')}) AS DECIMAL(28,4)) AS revenue,
       count(DISTINCT InvoiceNo) AS orders, count(*) AS lines, count(DISTINCT CustomerID) AS customers
FROM ledger"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""WITH {LEDGER}
SELECT CAST(CustomerID AS DECIMAL(18,0)) AS customer_id,
       count(DISTINCT coalesce(Country, chr(0) || 'null')) AS countries, count(*) AS ledger_lines,
       count(*) * count(DISTINCT coalesce(Country, chr(0) || 'null')) AS fact_rows
FROM ledger WHERE CustomerID IS NOT NULL GROUP BY 1 HAVING count(DISTINCT coalesce(Country, chr(0) || 'null')) >= 2"""

STAGED_TRANSACTIONS_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM stg"

FIRST_HUNDRED_TRANSACTIONS_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM stg ORDER BY transaction_id LIMIT 100"

CUSTOMER_DIMENSION_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM dim_customer"

PRODUCT_DIMENSION_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM dim_product"

DATE_DIMENSION_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM dim_date"

TIME_DIMENSION_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM dim_time"

SALES_FACT_SQL = f"WITH {LEDGER}, {STG} SELECT * FROM fact_sales"

SALES_FACT_BY_ID_COUNTRY_SQL = SALES_FACT_SQL.replace(
    "LEFT JOIN dim_customer c ON s.customer_id = c.customer_id",
    "LEFT JOIN dim_customer c ON s.customer_id = c.customer_id AND s.country IS NOT DISTINCT FROM c.country",
)

MONTHLY_REVENUE_SQL = f"WITH {LEDGER}, {STG} SELECT year, month_number, {REVENUE} AS revenue FROM star GROUP BY ALL"

TOTAL_REVENUE_SQL = f"WITH {LEDGER}, {STG} SELECT {REVENUE} AS revenue FROM star"

TOTAL_SALES_SQL = f"""WITH {LEDGER}, {STG}
SELECT count(DISTINCT invoice_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines FROM star"""



def _kpis_sql(group: str = "") -> str:
    select = f"{group}, " if group else ""
    by = f" GROUP BY {group}" if group else ""
    return f"""WITH {LEDGER}, {STG}
SELECT {select}{REVENUE} AS revenue, count(DISTINCT invoice_number) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS lines,
       CAST({REVENUE} / nullif(count(DISTINCT invoice_number), 0) AS DOUBLE) AS average_order_value,
       count(DISTINCT customer_id) AS customers
FROM star{by}"""


HEADLINE_KPIS_SQL = _kpis_sql()

COUNTRY_KPIS_SQL = _kpis_sql("country")

MONTH_KPIS_SQL = _kpis_sql("year, month_number")

TOP_PRODUCTS_SQL = f"""WITH {LEDGER}, {STG}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_code) AS INTEGER) AS rank, product_code,
       product_description, revenue
FROM (SELECT p.product_code, p.product_description, {REVENUE} AS revenue
      FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY ALL)
ORDER BY revenue DESC, product_code LIMIT 10"""

TOP_CUSTOMERS_SQL = f"""WITH {LEDGER}, {STG}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank, customer_id, revenue
FROM (SELECT customer_id, {REVENUE} AS revenue FROM star WHERE customer_key IS NOT NULL GROUP BY ALL)
ORDER BY revenue DESC, customer_id LIMIT 10"""

CUSTOMERS_PER_COUNTRY_SQL = f"""WITH {LEDGER}, {STG}
SELECT country, count(DISTINCT customer_id) AS customers, count(*) AS dimension_rows FROM dim_customer GROUP BY country"""

REPEATED_FACT_TRANSACTIONS_SQL = f"""WITH {LEDGER}, {STG}
SELECT transaction_id, count(*) AS n_records FROM fact_sales GROUP BY transaction_id HAVING count(*) > 1"""

NIGHTLY_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL.replace(LEDGER, TWO_DAY_LEDGER)

_SALE = "NOT coalesce(starts_with(invoice_number, 'C'), false)"

PRICE_HISTORY_SQL = f"""WITH {LEDGER}, {STG}
SELECT product_code, unit_price, min(invoice_date), max(invoice_date)
FROM stg WHERE {_SALE} AND unit_price IS NOT NULL GROUP BY ALL"""

RETURNED_SALES_SQL = f"""WITH {LEDGER}, {STG},
matched AS (
  SELECT r.transaction_id, r.invoice_date AS returned, s.transaction_id AS sale, s.invoice_date AS sold
  FROM (SELECT * FROM stg WHERE starts_with(invoice_number, 'C')) r
  LEFT JOIN (SELECT * FROM stg WHERE {_SALE}) s
    ON r.customer_id = s.customer_id AND r.product_code = s.product_code AND s.invoice_date <= r.invoice_date
  QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY s.invoice_date DESC NULLS LAST, s.transaction_id) = 1
)
SELECT transaction_id, sale, CAST(date_diff('day', CAST(sold AS DATE), CAST(returned AS DATE)) AS INTEGER) FROM matched"""

BOUGHT_TOGETHER_SQL = f"""WITH {LEDGER}, {STG},
basket AS (SELECT DISTINCT invoice_number, product_code FROM stg WHERE {_SALE} AND invoice_number IS NOT NULL AND product_code IS NOT NULL),
pair AS (
  SELECT a.product_code, b.product_code AS other, count(*) AS baskets
  FROM basket a JOIN basket b ON a.invoice_number = b.invoice_number AND a.product_code <> b.product_code GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY baskets DESC, other) AS rank FROM pair)
SELECT product_code, CAST(rank AS INTEGER), other, baskets, baskets / (SELECT count(*) FROM basket b WHERE b.product_code = ranked.product_code)
FROM ranked WHERE rank <= 5"""

CUSTOMER_RETENTION_SQL = f"""WITH {LEDGER}, {STG},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM stg WHERE {_SALE} AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER), count(*),
       count(*) / (SELECT count(DISTINCT customer_id) FROM placed p WHERE p.cohort = placed.cohort)
FROM placed GROUP BY cohort, month"""

CUSTOMER_SCORES_SQL = f"""WITH {LEDGER}, {STG},
customer AS (
  SELECT customer_id, max(CAST(invoice_date AS DATE)) FILTER ({_SALE}) AS last_sale,
         count(DISTINCT invoice_number) FILTER ({_SALE}) AS orders,
         CAST(coalesce(sum({_money('total_amount')}), 0) AS DECIMAL(28,4)) AS revenue
  FROM stg WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING last_sale IS NOT NULL
)
SELECT *, CAST(1 + floor(5 * (rank() OVER (ORDER BY last_sale) - 1) / count(*) OVER ()) AS INTEGER),
       CAST(1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / count(*) OVER ()) AS INTEGER),
       CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER ()) AS INTEGER)
FROM customer"""

LATE_LINES_SQL = """WITH landed AS (SELECT * FROM invoice_lines UNION ALL SELECT * FROM next_day_lines),
named AS (
  SELECT *, regexp_extract(source_file, '_[0-9]{8}_([0-9]{3})', 1) AS till,
         TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS file_date
  FROM landed WHERE InvoiceNo IS NOT NULL
),
invoice AS (
  SELECT till, InvoiceNo, CAST(min(file_date) - CAST(min(InvoiceDate) AS DATE) AS INTEGER) AS delay_days, count(*) AS lines
  FROM named WHERE till <> '' AND file_date IS NOT NULL GROUP BY till, InvoiceNo
)
SELECT till, delay_days, count(*), CAST(sum(lines) AS BIGINT) FROM invoice WHERE delay_days >= 1 GROUP BY ALL"""

FILE_RECONCILIATION_SQL = f"""WITH landed AS (SELECT * FROM invoice_lines UNION ALL SELECT * FROM next_day_lines),
kept AS ({KEPT.format(src='landed')}),
placed AS (SELECT ingest_seq, row_number() OVER (PARTITION BY {FINGERPRINT} ORDER BY ingest_seq DESC) AS place FROM kept),
judged AS (
  SELECT source_file, place, CASE WHEN CustomerID IS NULL OR isnan(CustomerID) THEN 1 WHEN Quantity = 0 THEN 2 WHEN place IS NULL THEN 3 END AS rule
  FROM landed LEFT JOIN placed USING (ingest_seq)
)
SELECT source_file, count(*), count(*) FILTER (rule = 1), count(*) FILTER (rule = 2), count(*) FILTER (rule = 3),
       count(*) FILTER (place > 1), count(*) FILTER (place = 1)
FROM judged GROUP BY source_file"""

LEDGER_MONTH_VERSIONS_SQL = f"""WITH {LEDGER},
{TWO_DAY_LEDGER.replace('ledger AS', 'later AS').replace('kept', 'kept2').replace('keyed', 'keyed2')},
batch AS (
  SELECT unique_row_id, InvoiceDate, unique_row_id IN (SELECT unique_row_id FROM ledger) AS known
  FROM keyed2 WHERE ingest_seq IN (SELECT ingest_seq FROM next_day_lines)
  QUALIFY row_number() OVER (PARTITION BY unique_row_id ORDER BY ingest_seq DESC) = 1
),
change AS (SELECT year(InvoiceDate) AS y, month(InvoiceDate) AS m, count(*) FILTER (NOT known) AS added, count(*) FILTER (known) AS updated FROM batch GROUP BY 1, 2),
first AS (SELECT year(InvoiceDate) AS y, month(InvoiceDate) AS m, count(*) AS n FROM ledger GROUP BY 1, 2),
last AS (SELECT year(InvoiceDate) AS y, month(InvoiceDate) AS m, count(*) AS n FROM later GROUP BY 1, 2)
SELECT first.y, first.m, 1, n, 0, n, change.added IS NULL
FROM first LEFT JOIN change ON first.y IS NOT DISTINCT FROM change.y AND first.m IS NOT DISTINCT FROM change.m
UNION ALL
SELECT change.y, change.m, 2, added, updated, n, true
FROM change JOIN last ON change.y IS NOT DISTINCT FROM last.y AND change.m IS NOT DISTINCT FROM last.m"""

_REST = FINGERPRINT.replace(f"{_num('Quantity')},", "")

CORRECTED_QUANTITIES_SQL = f"""WITH {LEDGER},
batch AS (
  SELECT {FINGERPRINT} AS id, {_REST} AS rest, Quantity AS new_quantity FROM ({KEPT.format(src='next_day_lines')})
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq DESC) = 1
),
earlier AS (
  SELECT {_REST} AS rest, count(*) AS lines, sum(Quantity) AS quantity, CAST(sum({_money('UnitPrice * Quantity')}) AS DECIMAL(28,4)) AS worth
  FROM ledger GROUP BY 1
)
SELECT id, new_quantity, lines, quantity, worth FROM batch JOIN earlier USING (rest) WHERE id NOT IN (SELECT unique_row_id FROM ledger)"""

MERGED_STAGING_VIEW_SQL = STAGED_TRANSACTIONS_SQL.replace(LEDGER, TWO_DAY_LEDGER)

CHECKED_SALES_FACT_SQL = SALES_FACT_SQL.replace(LEDGER, TWO_DAY_LEDGER).replace(
    "FROM ledger\n)", "FROM ledger WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL\n)", 1
)

CUBE_SQL = f"""WITH {LEDGER}, {STG},
timed AS (SELECT star.*, t.day_period FROM star LEFT JOIN dim_time t ON star.time_key = t.time_key)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month_number) = 0 THEN 'month' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                                 CASE WHEN grouping(day_period) = 0 THEN 'day_period' END), ''), 'total') AS sliced_by,
       year, month_number, country, day_period, {REVENUE} AS revenue, count(DISTINCT invoice_number) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines,
       CAST({REVENUE} / nullif(count(DISTINCT invoice_number), 0) AS DOUBLE) AS average_order_value, count(DISTINCT customer_id) AS customers
FROM timed GROUP BY CUBE ((year, month_number), country, day_period)"""


def _record(*fields: str) -> str:
    return "concat_ws(',', " + ", ".join(f"coalesce({f}, '')" for f in fields) + ")"


def _quoted(column: str) -> str:
    return f"""'"' || replace({column}, '"', '""') || '"'"""


def _whole(column: str) -> str:
    return f"CAST({column} AS VARCHAR)"


LOAD_RECORDS_SQL = f"""WITH {LEDGER}, {STG}
SELECT 'dim_customer', {_record(_whole('customer_key'), _whole('customer_id'), _quoted('country'))} FROM dim_customer
UNION ALL
SELECT 'dim_product', {_record(_quoted('product_key'), _quoted('product_code'), _quoted('product_description'),
                               "rtrim(rtrim(CAST(product_price AS VARCHAR), '0'), '.')")} FROM dim_product
UNION ALL
SELECT 'dim_date', {_record(_whole('date_key'), _whole('date'), _whole('year'), _whole('month_number'), _quoted('month_name'), _whole('day_of_month'),
                            _whole('day_of_year'), _whole('day_of_week_number'), _quoted('day_of_week_name'), _whole('quarter'))} FROM dim_date
UNION ALL
SELECT 'dim_time', {_record(_whole('time_key'), _quoted('time'), _whole('hour'), _whole('minute'), _whole('second'), _quoted('day_period'))} FROM dim_time
UNION ALL
SELECT 'fact_sales', {_record(_quoted('transaction_id'), _quoted('invoice_number'), _whole('date_key'), _whole('customer_key'), _quoted('product_key'),
                              _whole('time_key'), _whole('quantity'), _num('CASE WHEN total_amount = 0 THEN 0 ELSE total_amount END'), _whole('is_return'))} FROM fact_sales"""
