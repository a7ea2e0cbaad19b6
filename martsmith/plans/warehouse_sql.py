"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

The raw tables are expected as views named after them (``invoice_lines``,
``weekly_sales_train``, ...). Each ``*_SQL`` constant is one query over those views,
built from shared common table expressions so every layer is defined once. Tests
run these with DuckDB and compare the results with the Spark jobs.

Ratios are rounded half away from zero exactly, on scaled integers, because
DuckDB divides decimals in floating point.
"""

from __future__ import annotations

# Text that counts as "no value" in a raw cell.
_NA = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"

# Python's whitespace characters, as a DuckDB string expression.
_WS = "(" + " || ".join(
    f"chr({c})" for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
) + ")"


def _na(col: str) -> str:
    return f"CASE WHEN {col} IN {_NA} THEN NULL ELSE {col} END"


def _strip(col: str) -> str:
    return f"trim({col}, {_WS})"


def _title(col: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all(lower({col}), '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') THEN upper(t[1]) || t[2:] ELSE t END), '')"
    )


def _dec(col: str, p: int, s: int, signed: bool = True) -> str:
    sign = "[+-]?" if signed else ""
    return f"CASE WHEN regexp_full_match({col}, '{sign}\\d+(\\.\\d+)?') THEN TRY_CAST({col} AS DECIMAL({p},{s})) END"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


def _bool(col: str) -> str:
    return f"CASE lower({col}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"


def _round_div(num: str, den: str, num_scale: int, out_scale: int) -> str:
    """``num / den`` rounded half away from zero to ``out_scale`` places, exactly.

    ``num`` is a decimal with ``num_scale`` places and ``den`` an integer-valued
    number; NULL when ``den`` is 0 or NULL.
    """
    a = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {10 ** (out_scale - num_scale) if out_scale >= num_scale else 1}"
    b = f"CAST(({den}) AS HUGEINT)"
    if out_scale < num_scale:
        b = f"({b} * {10 ** (num_scale - out_scale)})"
    r = f"sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"CASE WHEN ({den}) <> 0 THEN CAST({r} AS DECIMAL(38,0)) / {10 ** out_scale} END"


CLEAN_CTES = f"""
inv_norm AS (
  SELECT {_na('InvoiceNo')} AS invoice_no, {_na('StockCode')} AS stock_code, {_na('Description')} AS description,
         {_na('Quantity')} AS quantity, {_na('InvoiceDate')} AS invoice_date, {_na('UnitPrice')} AS unit_price,
         {_na('CustomerID')} AS customer_id, {_na('Country')} AS country
  FROM invoice_lines
),
inv_distinct AS (SELECT DISTINCT * FROM inv_norm),
inv_text AS (
  SELECT *, {_strip('invoice_date')} AS t_date, {_strip('customer_id')} AS t_cust,
         {_strip('quantity')} AS t_qty, {_strip('unit_price')} AS t_price
  FROM inv_distinct
),
inv_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:[0-5]\\d:[0-5]\\d')
           THEN try_strptime(t_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(t_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:[0-5]\\d')
           THEN try_strptime(t_date, '%m/%d/%Y %H:%M') END AS p_ts,
    CASE WHEN regexp_full_match(t_cust, '\\d+(\\.0+)?') THEN TRY_CAST(split_part(t_cust, '.', 1) AS INTEGER) END AS p_cust,
    CASE WHEN regexp_full_match(t_qty, '[+-]?\\d+') THEN TRY_CAST(t_qty AS INTEGER) END AS p_qty,
    {_dec('t_price', 18, 6)} AS p_price
  FROM inv_text
),
clean_invoice_lines AS (
  SELECT invoice_no, stock_code, {_title(_strip('description'))} AS description, p_qty AS quantity,
         p_ts AS invoice_date, p_price AS unit_price, p_cust AS customer_id, {_strip('country')} AS country,
         CAST(CAST(p_qty AS DECIMAL(10,0)) * p_price AS DECIMAL(26,6)) AS total_sales
  FROM inv_typed
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND country IS NOT NULL
    AND p_ts IS NOT NULL AND p_cust IS NOT NULL AND p_qty > 0 AND p_price > 0 AND NOT starts_with(invoice_no, 'C')
),
wtr_distinct AS (
  SELECT DISTINCT Store AS store, Dept AS dept, {_na('Date')} AS date, {_na('Weekly_Sales')} AS weekly_sales,
         {_na('IsHoliday')} AS isholiday
  FROM weekly_sales_train
),
clean_weekly_train AS (
  SELECT * FROM (
    SELECT CAST(store AS BIGINT) AS store, CAST(dept AS BIGINT) AS dept, {_date(_strip('date'))} AS date,
           {_dec(_strip('weekly_sales'), 14, 2)} AS weekly_sales, {_bool(_strip('isholiday'))} AS isholiday
    FROM wtr_distinct)
  WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND isholiday IS NOT NULL
    AND weekly_sales IS NOT NULL AND weekly_sales >= 0
),
wte_distinct AS (
  SELECT DISTINCT Store AS store, Dept AS dept, {_na('Date')} AS date, {_na('IsHoliday')} AS isholiday
  FROM weekly_sales_test
),
clean_weekly_test AS (
  SELECT * FROM (
    SELECT CAST(store AS BIGINT) AS store, CAST(dept AS BIGINT) AS dept, {_date(_strip('date'))} AS date,
           {_bool(_strip('isholiday'))} AS isholiday
    FROM wte_distinct)
  WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL AND isholiday IS NOT NULL
),
clean_stores AS (
  SELECT CAST(store AS BIGINT) AS store, type, CAST(size AS BIGINT) AS size
  FROM (SELECT DISTINCT Store AS store, {_na('Type')} AS type, Size AS size FROM stores)
  WHERE store IS NOT NULL AND type IS NOT NULL AND size IS NOT NULL AND size > 0
),
ft_distinct AS (
  SELECT DISTINCT Store AS store, {_na('Date')} AS date, {_na('Temperature')} AS temperature,
         {_na('Fuel_Price')} AS fuel_price, {_na('MarkDown1')} AS markdown1, {_na('MarkDown2')} AS markdown2,
         {_na('MarkDown3')} AS markdown3, {_na('MarkDown4')} AS markdown4, {_na('MarkDown5')} AS markdown5,
         {_na('CPI')} AS cpi, {_na('Unemployment')} AS unemployment, {_na('IsHoliday')} AS isholiday
  FROM store_features
),
ft_typed AS (
  SELECT CAST(store AS BIGINT) AS f_store, {_date(_strip('date'))} AS f_date,
    {_dec(_strip('temperature'), 10, 2)} AS f_temperature, {_dec(_strip('fuel_price'), 10, 3)} AS f_fuel_price,
    {", ".join(f"coalesce({_dec(_strip(f'markdown{k}'), 16, 2)}, CAST(0 AS DECIMAL(16,2))) AS f_markdown{k}" for k in range(1, 6))},
    {_dec(_strip('cpi'), 14, 6)} AS f_cpi, {_dec(_strip('unemployment'), 10, 3)} AS f_unemployment,
    {_bool(_strip('isholiday'))} AS f_isholiday,
    ({" OR ".join(f"({c} IS NOT NULL AND {_dec(_strip(c), p, s)} IS NULL)" for c, p, s in
                 [*[(f"markdown{k}", 16, 2) for k in range(1, 6)], ("cpi", 14, 6), ("unemployment", 10, 3)])}) AS malformed,
    *
  FROM ft_distinct
),
ft_filled AS (
  SELECT *,
    coalesce(
      last_value(f_cpi IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(f_cpi IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS g_cpi,
    coalesce(
      last_value(f_unemployment IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(f_unemployment IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS g_unemployment
  FROM ft_typed
  WINDOW w AS (PARTITION BY f_store ORDER BY f_date ASC NULLS LAST, store ASC NULLS LAST, date ASC NULLS LAST,
               temperature ASC NULLS LAST, fuel_price ASC NULLS LAST, markdown1 ASC NULLS LAST,
               markdown2 ASC NULLS LAST, markdown3 ASC NULLS LAST, markdown4 ASC NULLS LAST,
               markdown5 ASC NULLS LAST, cpi ASC NULLS LAST, unemployment ASC NULLS LAST, isholiday ASC NULLS LAST)
),
clean_store_features AS (
  SELECT f_store AS store, f_date AS date, f_temperature AS temperature, f_fuel_price AS fuel_price,
    f_markdown1 AS markdown1, f_markdown2 AS markdown2, f_markdown3 AS markdown3, f_markdown4 AS markdown4,
    f_markdown5 AS markdown5, g_cpi AS cpi, g_unemployment AS unemployment, f_isholiday AS isholiday
  FROM ft_filled
  WHERE f_store IS NOT NULL AND f_date IS NOT NULL AND f_temperature IS NOT NULL AND f_fuel_price IS NOT NULL
    AND g_cpi IS NOT NULL AND g_unemployment IS NOT NULL AND f_isholiday IS NOT NULL AND NOT malformed
)"""

_FEATURE_VALUES = "f.temperature, f.fuel_price, f.markdown1, f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.cpi, f.unemployment"

MODEL_READY_CTES = f"""
model_ready_train AS (
  SELECT t.store, t.dept, t.date, t.weekly_sales, t.isholiday, s.type, s.size, {_FEATURE_VALUES}
  FROM clean_weekly_train t JOIN clean_stores s ON t.store = s.store
  JOIN clean_store_features f ON t.store = f.store AND t.date = f.date AND t.isholiday = f.isholiday
),
model_ready_test AS (
  SELECT t.store, t.dept, t.date, t.isholiday, s.type, s.size, {_FEATURE_VALUES}
  FROM clean_weekly_test t JOIN clean_stores s ON t.store = s.store
  JOIN clean_store_features f ON t.store = f.store AND t.date = f.date AND t.isholiday = f.isholiday
)"""

STAGING_CTES = """
stg_tx_typed AS (
  SELECT nullif(trim(invoice_no), '') AS invoice_no, nullif(trim(stock_code), '') AS stock_code,
         nullif(trim(description), '') AS product_description, quantity, invoice_date AS invoice_timestamp,
         TRY_CAST(unit_price AS DECIMAL(12,4)) AS unit_price, customer_id, nullif(trim(country), '') AS country,
         TRY_CAST(total_sales AS DECIMAL(14,4)) AS source_total_sales
  FROM clean_invoice_lines
),
stg_online_retail_transactions AS (
  SELECT md5(concat_ws('|', invoice_no, stock_code, product_description, CAST(quantity AS VARCHAR),
             strftime(invoice_timestamp, '%Y-%m-%d %H:%M:%S'), CAST(unit_price AS VARCHAR),
             CAST(customer_id AS VARCHAR), country, CAST(source_total_sales AS VARCHAR))) AS transaction_line_id,
         invoice_no, stock_code, product_description, quantity, invoice_timestamp,
         CAST(invoice_timestamp AS DATE) AS invoice_date, unit_price, customer_id, country,
         CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(22,4)) AS sales_amount, source_total_sales,
         'online_retail' AS source_system
  FROM stg_tx_typed
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND product_description IS NOT NULL
    AND country IS NOT NULL AND invoice_timestamp IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND source_total_sales >= 0
),
stg_ws_union AS (
  SELECT 'train' AS dataset_split, store, dept, date, weekly_sales, isholiday FROM clean_weekly_train
  UNION ALL
  SELECT 'test' AS dataset_split, store, dept, date, CAST(NULL AS DECIMAL(14,2)), isholiday FROM clean_weekly_test
),
stg_walmart_sales AS (
  SELECT md5(concat_ws('|', dataset_split, CAST(CAST(store AS INTEGER) AS VARCHAR),
             CAST(CAST(dept AS INTEGER) AS VARCHAR), strftime(date, '%Y-%m-%d'))) AS walmart_sales_id,
         dataset_split, TRY_CAST(store AS INTEGER) AS store_id, TRY_CAST(dept AS INTEGER) AS department_id,
         date AS sales_date, CASE WHEN dataset_split = 'train' THEN weekly_sales END AS weekly_sales_amount,
         isholiday AS is_holiday, 'walmart' AS source_system
  FROM stg_ws_union
  WHERE TRY_CAST(store AS INTEGER) > 0 AND TRY_CAST(dept AS INTEGER) > 0 AND date IS NOT NULL
    AND isholiday IS NOT NULL AND (dataset_split <> 'train' OR weekly_sales IS NOT NULL)
),
stg_walmart_stores AS (
  SELECT store_id, store_type, store_size, 'walmart' AS source_system FROM (
    SELECT TRY_CAST(store AS INTEGER) AS store_id, nullif(upper(trim(type)), '') AS store_type,
           TRY_CAST(size AS INTEGER) AS store_size FROM clean_stores)
  WHERE store_type IN ('A', 'B', 'C') AND store_id > 0 AND store_size > 0
),
stg_walmart_features AS (
  SELECT md5(concat_ws('|', CAST(store_id AS VARCHAR), strftime(feature_date, '%Y-%m-%d'))) AS walmart_feature_id,
         * , 'walmart' AS source_system FROM (
    SELECT TRY_CAST(store AS INTEGER) AS store_id, date AS feature_date,
           TRY_CAST(temperature AS DECIMAL(8,2)) AS temperature, TRY_CAST(fuel_price AS DECIMAL(8,3)) AS fuel_price,
           CAST(greatest(coalesce(markdown1, 0), 0) AS DECIMAL(14,2)) AS markdown_1,
           CAST(greatest(coalesce(markdown2, 0), 0) AS DECIMAL(14,2)) AS markdown_2,
           CAST(greatest(coalesce(markdown3, 0), 0) AS DECIMAL(14,2)) AS markdown_3,
           CAST(greatest(coalesce(markdown4, 0), 0) AS DECIMAL(14,2)) AS markdown_4,
           CAST(greatest(coalesce(markdown5, 0), 0) AS DECIMAL(14,2)) AS markdown_5,
           TRY_CAST(cpi AS DECIMAL(12,6)) AS cpi, TRY_CAST(unemployment AS DECIMAL(8,3)) AS unemployment_rate,
           isholiday AS is_holiday
    FROM clean_store_features)
  WHERE store_id > 0 AND feature_date IS NOT NULL AND temperature IS NOT NULL AND fuel_price > 0 AND cpi > 0
    AND unemployment_rate >= 0 AND is_holiday IS NOT NULL
)"""

WAREHOUSE_CTES = """
dd_bounds AS (
  SELECT min(lo) AS lo, max(hi) AS hi FROM (
    SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM stg_online_retail_transactions
    UNION ALL SELECT min(sales_date), max(sales_date) FROM stg_walmart_sales
    UNION ALL SELECT min(feature_date), max(feature_date) FROM stg_walmart_features)
),
dd_days AS (
  SELECT CAST(d AS DATE) AS d FROM dd_bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE lo IS NOT NULL AND hi IS NOT NULL
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
         CAST(week(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
  FROM dd_days
),
product_names AS (
  -- The best name has the most lines; min() of a struct breaks ties by the name itself.
  SELECT stock_code AS product_code, min({'fewer': -lines, 'name': product_description}).name AS product_name
  FROM (SELECT stock_code, product_description, count(*) AS lines FROM stg_online_retail_transactions GROUP BY ALL)
  GROUP BY ALL
),
department_names AS (
  SELECT DISTINCT department_id, department_id::VARCHAR AS product_code, concat('Department ', department_id) AS product_name
  FROM stg_walmart_sales
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY source_system, product_code) AS product_key, product_code, product_name,
         department_id, product_level, source_system
  FROM (SELECT *, 'product' AS product_level, 'online_retail' AS source_system FROM product_names
        UNION ALL BY NAME
        SELECT *, 'department' AS product_level, 'walmart' AS source_system FROM department_names)
),
dc_members AS (
  SELECT DISTINCT customer_id, CAST(customer_id AS VARCHAR) AS customer_reference, country, FALSE AS is_unknown,
         'online_retail' AS source_system
  FROM stg_online_retail_transactions
  UNION ALL
  SELECT CAST(NULL AS INTEGER), 'UNKNOWN', CAST(NULL AS VARCHAR), TRUE, 'walmart'
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY source_system, customer_reference, country NULLS FIRST) AS BIGINT)
           AS customer_key, *
  FROM dc_members
),
ds_members AS (
  SELECT store_id, CAST(store_id AS VARCHAR) AS store_reference, 'Walmart Store ' || CAST(store_id AS VARCHAR) AS store_name,
         store_type, store_size, TRUE AS is_physical_store, FALSE AS is_unknown, 'walmart' AS source_system
  FROM stg_walmart_stores
  UNION ALL
  SELECT CAST(NULL AS INTEGER), 'ONLINE_CHANNEL', 'Online channel (physical store not supplied)', 'ONLINE',
         CAST(NULL AS INTEGER), FALSE, TRUE, 'online_retail'
),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY source_system, store_reference) AS BIGINT) AS store_key, *
  FROM ds_members
),
fact_rows AS (
  SELECT t.transaction_line_id AS source_record_id, t.source_system, 'invoice_line' AS sales_grain,
         CAST(NULL AS VARCHAR) AS dataset_split,
         CAST(year(t.invoice_date) * 10000 + month(t.invoice_date) * 100 + day(t.invoice_date) AS INTEGER) AS date_key,
         p.product_key, c.customer_key, s.store_key, t.invoice_no, CAST(NULL AS BOOLEAN) AS is_holiday, t.quantity,
         CAST(t.unit_price AS DECIMAL(12,4)) AS unit_price, TRY_CAST(t.sales_amount AS DECIMAL(16,4)) AS sales_amount,
         TRY_CAST(t.sales_amount AS DECIMAL(16,4)) AS revenue,
         TRY_CAST(t.source_total_sales AS DECIMAL(16,4)) AS source_sales_amount,
         CAST(NULL AS DECIMAL(16,2)) AS weekly_sales_amount
  FROM stg_online_retail_transactions t
  JOIN dim_product p ON p.source_system = 'online_retail' AND p.product_code = t.stock_code
  JOIN dim_customer c ON c.source_system = 'online_retail' AND c.customer_id = t.customer_id AND c.country = t.country
  JOIN dim_store s ON s.source_system = 'online_retail' AND s.store_reference = 'ONLINE_CHANNEL'
  UNION ALL
  SELECT w.walmart_sales_id, w.source_system, 'weekly_store_department', w.dataset_split,
         CAST(year(w.sales_date) * 10000 + month(w.sales_date) * 100 + day(w.sales_date) AS INTEGER),
         p.product_key, c.customer_key, s.store_key, CAST(NULL AS VARCHAR), w.is_holiday, CAST(NULL AS INTEGER),
         CAST(NULL AS DECIMAL(12,4)), CAST(w.weekly_sales_amount AS DECIMAL(16,4)),
         CAST(w.weekly_sales_amount AS DECIMAL(16,4)), CAST(w.weekly_sales_amount AS DECIMAL(16,4)),
         CAST(w.weekly_sales_amount AS DECIMAL(16,2))
  FROM stg_walmart_sales w
  JOIN dim_product p ON p.source_system = 'walmart' AND p.department_id = w.department_id
  JOIN dim_store s ON s.source_system = 'walmart' AND s.store_id = w.store_id
  JOIN dim_customer c ON c.source_system = 'walmart' AND c.customer_reference = 'UNKNOWN'
  WHERE w.dataset_split = 'train'
),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY source_system, source_record_id) AS BIGINT) AS sales_key, *
  FROM fact_rows
)"""

MART_CTES = f"""
pp_totals AS (
  SELECT product_key, count(*) AS sales_rows, count(DISTINCT invoice_no) AS invoice_count,
         CAST(sum(coalesce(quantity, 0)) AS DECIMAL(16,2)) AS quantity_sold,
         CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(16,2)) AS total_revenue,
         CAST({_round_div('sum(unit_price)', 'count(unit_price)', 4, 4)} AS DECIMAL(14,4)) AS average_unit_price
  FROM fact_sales GROUP BY product_key
),
pp_ranked AS (
  SELECT p.*, t.sales_rows, t.invoice_count, t.quantity_sold, t.total_revenue, t.average_unit_price,
         row_number() OVER w AS revenue_rank, ntile(4) OVER w AS tile
  FROM dim_product p JOIN pp_totals t ON p.product_key = t.product_key
  WINDOW w AS (PARTITION BY p.source_system ORDER BY t.total_revenue DESC, p.product_name ASC NULLS LAST, p.product_key)
),
product_performance AS (
  SELECT product_key, product_code, product_name, department_id, product_level, source_system,
         CAST(sales_rows AS BIGINT) AS sales_rows, CAST(invoice_count AS BIGINT) AS invoice_count,
         quantity_sold, quantity_sold AS units_sold, total_revenue, total_revenue AS sales_amount,
         average_unit_price, CAST(revenue_rank AS BIGINT) AS revenue_rank,
         CASE tile WHEN 1 THEN 'top_quartile' WHEN 4 THEN 'bottom_quartile' ELSE 'middle' END AS performance_band
  FROM pp_ranked
),
cp_totals AS (
  SELECT f.customer_key, min(d.date) AS first_purchase_date, max(d.date) AS last_purchase_date,
         count(*) AS sales_rows, count(DISTINCT f.invoice_no) AS invoice_count,
         CAST(sum(coalesce(f.sales_amount, 0)) AS DECIMAL(16,2)) AS total_revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.customer_key
),
cp_ranked AS (
  SELECT c.*, t.first_purchase_date, t.last_purchase_date, t.sales_rows, t.invoice_count, t.total_revenue,
         ntile(4) OVER (PARTITION BY c.source_system ORDER BY t.total_revenue DESC,
                        c.customer_reference ASC NULLS LAST, c.customer_key) AS tile
  FROM dim_customer c JOIN cp_totals t ON c.customer_key = t.customer_key
),
customer_performance AS (
  SELECT customer_key, customer_id, customer_reference, country, is_unknown, source_system, first_purchase_date,
         last_purchase_date, CAST(sales_rows AS BIGINT) AS sales_rows, CAST(invoice_count AS BIGINT) AS invoice_count,
         total_revenue, total_revenue AS sales_amount,
         CAST({_round_div('total_revenue', 'CASE WHEN invoice_count > 0 THEN invoice_count ELSE sales_rows END', 2, 2)}
              AS DECIMAL(20,2)) AS average_order_value,
         invoice_count > 1 AS is_repeat_customer,
         CASE WHEN is_unknown THEN 'unknown' WHEN tile = 1 THEN 'high_value' WHEN tile = 4 THEN 'low_value'
              ELSE 'standard' END AS customer_segment
  FROM cp_ranked
),
sp_totals AS (
  SELECT f.store_key, min(d.date) AS first_sales_date, max(d.date) AS last_sales_date, count(*) AS sales_rows,
         CAST(sum(coalesce(f.sales_amount, 0)) AS DECIMAL(16,2)) AS total_revenue,
         CAST(coalesce(sum(CASE WHEN f.is_holiday THEN coalesce(f.sales_amount, 0) END), 0) AS DECIMAL(16,2)) AS holiday_revenue,
         CAST(coalesce(sum(CASE WHEN NOT f.is_holiday THEN coalesce(f.sales_amount, 0) END), 0) AS DECIMAL(16,2))
           AS non_holiday_revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.store_key
),
store_performance AS (
  SELECT s.*, t.first_sales_date, t.last_sales_date, CAST(t.sales_rows AS BIGINT) AS sales_rows, t.total_revenue,
         t.total_revenue AS sales_amount, t.holiday_revenue, t.non_holiday_revenue,
         CAST({_round_div('t.total_revenue', 's.store_size', 2, 4)} AS DECIMAL(20,4)) AS sales_per_store_size,
         CAST(row_number() OVER (PARTITION BY s.source_system ORDER BY t.total_revenue DESC,
              s.store_reference ASC NULLS LAST, s.store_key) AS BIGINT) AS store_revenue_rank
  FROM dim_store s JOIN sp_totals t ON s.store_key = t.store_key
),
forecasting_base AS (
  SELECT w.sales_date AS date, w.sales_date, w.store_id, w.department_id AS product_id, w.department_id,
         'Department ' || CAST(w.department_id AS VARCHAR) AS category,
         CAST(w.weekly_sales_amount AS DECIMAL(16,2)) AS revenue,
         CAST(w.weekly_sales_amount AS DECIMAL(16,2)) AS weekly_sales_amount, CAST(NULL AS DECIMAL(16,2)) AS quantity,
         w.is_holiday AS holiday_flag, w.is_holiday, s.store_type, s.store_size, f.temperature, f.fuel_price,
         f.markdown_1, f.markdown_2, f.markdown_3, f.markdown_4, f.markdown_5, f.cpi, f.unemployment_rate,
         w.source_system
  FROM stg_walmart_sales w
  LEFT JOIN stg_walmart_stores s ON w.store_id = s.store_id
  LEFT JOIN stg_walmart_features f ON w.store_id = f.store_id AND w.sales_date = f.feature_date
  WHERE w.dataset_split = 'train' AND w.weekly_sales_amount IS NOT NULL
)"""

_ALL = ",".join([CLEAN_CTES, MODEL_READY_CTES, STAGING_CTES, WAREHOUSE_CTES, MART_CTES])


def _q(select: str) -> str:
    return f"WITH {_ALL}\n{select}"


CLEAN_INVOICE_LINES_SQL = _q("SELECT * FROM clean_invoice_lines")
CLEAN_WEEKLY_TRAIN_SQL = _q("SELECT * FROM clean_weekly_train")
CLEAN_WEEKLY_TEST_SQL = _q("SELECT * FROM clean_weekly_test")
CLEAN_STORES_SQL = _q("SELECT * FROM clean_stores")
CLEAN_STORE_FEATURES_SQL = _q("SELECT * FROM clean_store_features")
MODEL_READY_TRAIN_SQL = _q("SELECT * FROM model_ready_train")
MODEL_READY_TEST_SQL = _q("SELECT * FROM model_ready_test")
STAGE_TRANSACTIONS_SQL = _q("SELECT * FROM stg_online_retail_transactions")
STAGE_WEEKLY_SALES_SQL = _q("SELECT * FROM stg_walmart_sales")
STAGE_STORES_SQL = _q("SELECT * FROM stg_walmart_stores")
STAGE_FEATURES_SQL = _q("SELECT * FROM stg_walmart_features")
DIM_DATE_SQL = _q("SELECT * FROM dim_date")
DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = _q("SELECT * FROM dim_customer")
DIM_STORE_SQL = _q("SELECT * FROM dim_store")
FACT_SALES_SQL = _q("SELECT * FROM fact_sales")
PRODUCT_PERFORMANCE_SQL = _q("SELECT * FROM product_performance")
CUSTOMER_PERFORMANCE_SQL = _q("SELECT * FROM customer_performance")
STORE_PERFORMANCE_SQL = _q("SELECT * FROM store_performance")
FORECASTING_BASE_SQL = _q("SELECT * FROM forecasting_base")

KPI_SOURCE_SUMMARY_SQL = _q("""
SELECT source_system, CAST(count(*) AS BIGINT) AS sales_rows, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units_sold,
       CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(20,2)) AS sales_amount
FROM fact_sales GROUP BY source_system ORDER BY sales_amount DESC, source_system""")
KPI_HOLIDAY_IMPACT_SQL = _q(f"""
SELECT is_holiday, CAST(count(*) AS BIGINT) AS sales_rows,
       CAST({_round_div('sum(weekly_sales_amount)', 'count(weekly_sales_amount)', 2, 2)} AS DECIMAL(20,2))
         AS average_weekly_sales,
       CAST(sum(weekly_sales_amount) AS DECIMAL(20,2)) AS total_weekly_sales
FROM fact_sales WHERE source_system = 'walmart' GROUP BY is_holiday ORDER BY is_holiday NULLS LAST""")
KPI_TOP_PRODUCTS_SQL = _q("""
SELECT product_key, product_name, source_system, sales_rows, units_sold, sales_amount
FROM product_performance ORDER BY sales_amount DESC, product_key LIMIT 20""")
KPI_TOP_CUSTOMERS_SQL = _q("""
SELECT customer_key, country, invoice_count, sales_rows, sales_amount
FROM customer_performance WHERE source_system = 'online_retail' ORDER BY sales_amount DESC, customer_key LIMIT 20""")
KPI_TOP_STORES_SQL = _q("""
SELECT store_id, store_type, store_size, sales_rows, sales_amount, sales_per_store_size
FROM store_performance WHERE source_system = 'walmart' ORDER BY sales_amount DESC, store_key LIMIT 20""")
TOP_PRODUCTS_SQL = _q("""
SELECT product_key, product_code, product_name, department_id, product_level, source_system, sales_rows,
       quantity_sold, total_revenue, revenue_rank, performance_band
FROM product_performance ORDER BY total_revenue DESC, product_name, product_key LIMIT 10""")
TOP_STORES_SQL = _q("""
SELECT store_key, store_id, store_name, store_type, store_size, source_system, sales_rows, total_revenue,
       holiday_revenue, non_holiday_revenue, sales_per_store_size, store_revenue_rank
FROM store_performance ORDER BY total_revenue DESC, store_reference, store_key LIMIT 20""")
REPORT_PRODUCT_BANDS_SQL = _q("""
SELECT source_system, performance_band, CAST(count(*) AS BIGINT) AS products,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
FROM product_performance GROUP BY 1, 2""")
REPORT_SEGMENT_REVENUE_SQL = _q("""
SELECT customer_segment, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue FROM customer_performance GROUP BY 1""")
REPORT_COUNTRY_REVENUE_SQL = _q("""
SELECT country, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
FROM customer_performance WHERE source_system = 'online_retail' GROUP BY 1""")
REPORT_HOLIDAY_SPLIT_SQL = _q("""
SELECT store_type, CAST(sum(holiday_revenue) AS DECIMAL(20,2)) AS holiday_revenue,
       CAST(sum(non_holiday_revenue) AS DECIMAL(20,2)) AS non_holiday_revenue
FROM store_performance GROUP BY 1""")
REPORT_WEEKLY_TREND_SQL = _q("""
SELECT date, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM forecasting_base GROUP BY 1 ORDER BY 1""")
MEASURES_PRODUCT_SQL = _q("""
SELECT CAST(sum(total_revenue) AS DECIMAL(20,2)) AS product_revenue,
       CAST(sum(quantity_sold) AS DECIMAL(20,2)) AS product_quantity_sold,
       avg(CAST(total_revenue AS DOUBLE)) AS average_product_revenue, CAST(min(revenue_rank) AS BIGINT) AS top_product_rank
FROM product_performance""")
MEASURES_CUSTOMER_SQL = _q("""
SELECT CAST(sum(total_revenue) AS DECIMAL(20,2)) AS customer_revenue,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT CASE WHEN is_repeat_customer THEN customer_key END) AS BIGINT) AS repeat_customer_count,
       CAST(count(DISTINCT CASE WHEN is_repeat_customer THEN customer_key END) AS DOUBLE)
         / nullif(CAST(count(DISTINCT customer_key) AS DOUBLE), 0) AS repeat_customer_rate
FROM customer_performance""")
MEASURES_STORE_SQL = _q("""
SELECT CAST(sum(total_revenue) AS DECIMAL(20,2)) AS store_revenue,
       CAST(sum(holiday_revenue) AS DECIMAL(20,2)) AS holiday_revenue,
       CAST(sum(non_holiday_revenue) AS DECIMAL(20,2)) AS non_holiday_revenue,
       CAST(sum(holiday_revenue) AS DOUBLE)
         / nullif(CAST(sum(holiday_revenue) + sum(non_holiday_revenue) AS DOUBLE), 0) AS holiday_revenue_share,
       avg(CAST(sales_per_store_size AS DOUBLE)) AS average_sales_per_store_size
FROM store_performance""")
MEASURES_FORECASTING_SQL = _q("""
SELECT CAST(sum(revenue) AS DECIMAL(20,2)) AS forecasting_base_revenue, CAST(count(*) AS BIGINT) AS forecasting_record_count,
       avg(CAST(revenue AS DOUBLE)) AS average_weekly_revenue,
       CAST(sum(CASE WHEN holiday_flag THEN revenue END) AS DECIMAL(20,2)) AS holiday_week_revenue
FROM forecasting_base""")

# Reference SQL by query name.
REFERENCE_SQL = {
    "clean_invoice_lines": CLEAN_INVOICE_LINES_SQL,
    "clean_weekly_train": CLEAN_WEEKLY_TRAIN_SQL,
    "clean_weekly_test": CLEAN_WEEKLY_TEST_SQL,
    "clean_stores": CLEAN_STORES_SQL,
    "clean_store_features": CLEAN_STORE_FEATURES_SQL,
    "model_ready_train": MODEL_READY_TRAIN_SQL,
    "model_ready_test": MODEL_READY_TEST_SQL,
    "stage_transactions": STAGE_TRANSACTIONS_SQL,
    "stage_weekly_sales": STAGE_WEEKLY_SALES_SQL,
    "stage_stores": STAGE_STORES_SQL,
    "stage_features": STAGE_FEATURES_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_store": DIM_STORE_SQL,
    "fact_sales": FACT_SALES_SQL,
    "mart_product_performance": PRODUCT_PERFORMANCE_SQL,
    "mart_customer_performance": CUSTOMER_PERFORMANCE_SQL,
    "mart_store_performance": STORE_PERFORMANCE_SQL,
    "mart_forecasting_base": FORECASTING_BASE_SQL,
    "kpi_source_summary": KPI_SOURCE_SUMMARY_SQL,
    "kpi_holiday_impact": KPI_HOLIDAY_IMPACT_SQL,
    "kpi_top_products": KPI_TOP_PRODUCTS_SQL,
    "kpi_top_customers": KPI_TOP_CUSTOMERS_SQL,
    "kpi_top_stores": KPI_TOP_STORES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_stores": TOP_STORES_SQL,
    "report_product_bands": REPORT_PRODUCT_BANDS_SQL,
    "report_segment_revenue": REPORT_SEGMENT_REVENUE_SQL,
    "report_country_revenue": REPORT_COUNTRY_REVENUE_SQL,
    "report_holiday_split": REPORT_HOLIDAY_SPLIT_SQL,
    "report_weekly_trend": REPORT_WEEKLY_TREND_SQL,
    "measures_product": MEASURES_PRODUCT_SQL,
    "measures_customer": MEASURES_CUSTOMER_SQL,
    "measures_store": MEASURES_STORE_SQL,
    "measures_forecasting": MEASURES_FORECASTING_SQL,
}


# ---------------------------------------------------------------- profiles, tests and keys

# Columns of the raw input tables, with the text ones marked, for the cell profiles.
RAW_COLUMNS = {
    "invoice_lines": [("InvoiceNo", True), ("StockCode", True), ("Description", True), ("Quantity", True),
                      ("InvoiceDate", True), ("UnitPrice", True), ("CustomerID", True), ("Country", True)],
    "weekly_sales_train": [("Store", False), ("Dept", False), ("Date", True), ("Weekly_Sales", True),
                           ("IsHoliday", True)],
    "weekly_sales_test": [("Store", False), ("Dept", False), ("Date", True), ("IsHoliday", True)],
    "stores": [("Store", False), ("Type", True), ("Size", False)],
    "store_features": [("Store", False), ("Date", True), ("Temperature", True), ("Fuel_Price", True),
                       ("MarkDown1", True), ("MarkDown2", True), ("MarkDown3", True), ("MarkDown4", True),
                       ("MarkDown5", True), ("CPI", True), ("Unemployment", True), ("IsHoliday", True)],
    "forecast_requests": [("request_id", False), ("date", False), ("store_id", False), ("department_id", False),
                          ("holiday_flag", False), ("store_type", True), ("store_size", False),
                          ("temperature", False), ("fuel_price", False), ("markdown_1", False),
                          ("markdown_2", False), ("markdown_3", False), ("markdown_4", False),
                          ("markdown_5", False), ("cpi", False), ("unemployment_rate", False)],
}


def _missing(col: str, text: bool) -> str:
    return f"count_if({col} IS NULL OR {col} IN {_NA})" if text else f"count_if({col} IS NULL)"


PROFILE_MISSING_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST({' + '.join(_missing(c, text) for c, text in cols)} AS BIGINT) AS missing_cells FROM {t}"
    for t, cols in RAW_COLUMNS.items()
)

PROFILE_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows FROM {t}"
    for t in RAW_COLUMNS
)


def _test_rows(suite: dict) -> str:
    parts = []
    for table, (not_null, unique, accepted) in suite.items():
        for c in not_null:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null' AS test, '{c}' AS column_name, "
                         f"CAST(count_if({c} IS NULL) AS BIGINT) AS violations FROM {table}")
        for c, values in accepted.items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{table}', 'accepted_values', '{c}', CAST(count(DISTINCT CASE WHEN {c} NOT IN "
                         f"({listed}) THEN {c} END) AS BIGINT) FROM {table}")
        for c in unique:
            parts.append(f"SELECT '{table}', 'unique', '{c}', CAST(count(*) AS BIGINT) FROM "
                         f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    body = "\nUNION ALL\n".join(parts)
    return _q(f"SELECT table_name, test, column_name, violations, violations = 0 AS passed FROM ({body})")


# Declared tests per table: (not null, unique, accepted values); the same suites the checks run.
_SOURCES = ["online_retail", "walmart"]
_STAGING_SUITE = {
    "stg_online_retail_transactions": (["transaction_line_id", "invoice_no", "stock_code", "sales_amount"],
                                       ["transaction_line_id"], {"source_system": ["online_retail"]}),
    "stg_walmart_sales": (["walmart_sales_id", "store_id", "department_id"], ["walmart_sales_id"],
                          {"dataset_split": ["train", "test"], "source_system": ["walmart"]}),
    "stg_walmart_stores": (["store_id"], ["store_id"], {"store_type": ["A", "B", "C"]}),
    "stg_walmart_features": (["walmart_feature_id", "store_id", "feature_date"], ["walmart_feature_id"], {}),
}
_WAREHOUSE_SUITE = {
    "dim_date": (["date_key", "date"], ["date_key", "date"], {}),
    "dim_product": (["product_key"], ["product_key"], {"source_system": _SOURCES}),
    "dim_customer": (["customer_key"], ["customer_key"], {"source_system": _SOURCES}),
    "dim_store": (["store_key"], ["store_key"], {"source_system": _SOURCES}),
    "fact_sales": (["sales_key", "source_record_id", "date_key", "product_key", "customer_key", "store_key"],
                   ["sales_key"], {"source_system": _SOURCES}),
}

CHECK_STAGING_TESTS_SQL = _test_rows(_STAGING_SUITE)
CHECK_WAREHOUSE_TESTS_SQL = _test_rows(_WAREHOUSE_SUITE)

_KEYS = [
    ("dim_date", "primary", ["date_key"], False),
    ("dim_date", "unique", ["date"], False),
    ("dim_product", "primary", ["product_key"], False),
    ("dim_product", "unique", ["source_system", "product_code"], False),
    ("dim_customer", "primary", ["customer_key"], False),
    ("dim_customer", "unique", ["source_system", "customer_reference", "country"], True),
    ("dim_store", "primary", ["store_key"], False),
    ("dim_store", "unique", ["source_system", "store_reference"], False),
    ("fact_sales", "primary", ["sales_key"], False),
    ("fact_sales", "unique", ["source_system", "source_record_id"], False),
]


def _key_row(table: str, kind: str, cols: list[str], nulls_equal: bool) -> str:
    cl = ", ".join(cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    where = "" if (kind == "unique" and nulls_equal) else f"WHERE NOT ({any_null})"
    repeats = f"(SELECT count(*) FROM (SELECT {cl} FROM {table} {where} GROUP BY {cl} HAVING count(*) > 1))"
    nulls = f" + (SELECT count_if({any_null}) FROM {table})" if kind == "primary" else ""
    return (f"SELECT '{table}' AS table_name, '{kind}' AS constraint_kind, '{','.join(cols)}' AS key_columns, "
            f"CAST({repeats}{nulls} AS BIGINT) AS violations")


CHECK_WAREHOUSE_KEYS_SQL = _q("\nUNION ALL\n".join(_key_row(*k) for k in _KEYS))

CHECK_FACT_FOREIGN_KEYS_SQL = _q("\nUNION ALL\n".join(
    f"SELECT 'fact_sales' AS table_name, '{col}' AS key_column, '{dim}' AS referenced_table, "
    f"CAST(count(*) AS BIGINT) AS orphans FROM fact_sales f WHERE f.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} = f.{col})"
    for col, dim in [("date_key", "dim_date"), ("product_key", "dim_product"), ("customer_key", "dim_customer"),
                     ("store_key", "dim_store")]
))

LAYER_ROW_COUNTS_SQL = _q("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["stg_online_retail_transactions", "stg_walmart_sales", "stg_walmart_stores", "stg_walmart_features",
              "dim_date", "dim_product", "dim_customer", "dim_store", "fact_sales",
              "product_performance", "customer_performance", "store_performance", "forecasting_base"]
) + """
UNION ALL
SELECT 'sales_overview', CAST(count(DISTINCT (source_system, date_key // 100)) AS BIGINT) FROM fact_sales
ORDER BY table_name""")

# ---------------------------------------------------------------- forecasting inputs

_LINEAR = ["store_id", "department_id", "holiday_flag", "store_size", "temperature", "fuel_price", "markdown_1",
           "markdown_2", "markdown_3", "markdown_4", "markdown_5", "cpi", "unemployment_rate", "year", "month",
           "week_of_year", "store_type_A", "store_type_B", "store_type_C"]

LINEAR_FEATURE_CTES = """
lf_all AS (
  SELECT date, CAST(store_id AS DOUBLE) AS store_id, CAST(department_id AS DOUBLE) AS department_id,
         CASE WHEN holiday_flag IS NULL THEN NULL WHEN holiday_flag THEN 1.0 ELSE 0.0 END AS holiday_flag,
         CAST(store_size AS DOUBLE) AS store_size, CAST(temperature AS DOUBLE) AS temperature,
         CAST(fuel_price AS DOUBLE) AS fuel_price, CAST(markdown_1 AS DOUBLE) AS markdown_1,
         CAST(markdown_2 AS DOUBLE) AS markdown_2, CAST(markdown_3 AS DOUBLE) AS markdown_3,
         CAST(markdown_4 AS DOUBLE) AS markdown_4, CAST(markdown_5 AS DOUBLE) AS markdown_5,
         CAST(cpi AS DOUBLE) AS cpi, CAST(unemployment_rate AS DOUBLE) AS unemployment_rate,
         CAST(year(date) AS DOUBLE) AS year, CAST(month(date) AS DOUBLE) AS month,
         CAST(week(date) AS DOUBLE) AS week_of_year,
         CASE WHEN store_type = 'A' THEN 1.0 ELSE 0.0 END AS store_type_A,
         CASE WHEN store_type = 'B' THEN 1.0 ELSE 0.0 END AS store_type_B,
         CASE WHEN store_type = 'C' THEN 1.0 ELSE 0.0 END AS store_type_C,
         CAST(revenue AS DOUBLE) AS revenue
  FROM forecasting_base
),
ml_features_linear AS (
  SELECT * FROM lf_all WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in [*_LINEAR, "revenue"]) + """
)"""

ML_FEATURES_LINEAR_SQL = f"WITH {_ALL},{LINEAR_FEATURE_CTES}\nSELECT * FROM ml_features_linear"

_SPLIT_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in
                         ["date", "store_id", "department_id", "revenue",
                          *[c for c in _LINEAR if c not in ("store_id", "department_id")]])
ML_SPLIT_CHRONOLOGICAL_SQL = f"""WITH {_ALL},{LINEAR_FEATURE_CTES}
SELECT * EXCLUDE (pos, n), CASE WHEN pos <= floor(CAST(n AS DOUBLE) * (1 - CAST(0.2 AS DOUBLE))) THEN 'train'
       ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY {_SPLIT_ORDER}) AS pos, count(*) OVER () AS n FROM ml_features_linear)"""

VALIDATE_FORECAST_REQUESTS_SQL = """
SELECT request_id, len(reasons) = 0 AS valid, reasons, coalesce(holiday_flag, FALSE) AS holiday_flag,
       coalesce(markdown_1, 0.0) AS markdown_1, coalesce(markdown_2, 0.0) AS markdown_2,
       coalesce(markdown_3, 0.0) AS markdown_3, coalesce(markdown_4, 0.0) AS markdown_4,
       coalesce(markdown_5, 0.0) AS markdown_5
FROM (
  SELECT *, list_filter([
      CASE WHEN date IS NULL THEN 'date_required' END,
      CASE WHEN NOT coalesce(store_id > 0, FALSE) THEN 'store_id_positive' END,
      CASE WHEN NOT coalesce(department_id > 0, FALSE) THEN 'department_id_positive' END,
      CASE WHEN NOT coalesce(store_type IN ('A', 'B', 'C'), FALSE) THEN 'store_type_valid' END,
      CASE WHEN NOT coalesce(store_size > 0, FALSE) THEN 'store_size_positive' END,
      CASE WHEN temperature IS NULL THEN 'temperature_required' END,
      CASE WHEN NOT coalesce(fuel_price > 0, FALSE) THEN 'fuel_price_positive' END,
      CASE WHEN NOT coalesce(cpi > 0, FALSE) THEN 'cpi_positive' END,
      CASE WHEN NOT coalesce(unemployment_rate >= 0, FALSE) THEN 'unemployment_non_negative' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM forecast_requests)"""

REFERENCE_SQL.update({
    "profile_missing_cells": PROFILE_MISSING_CELLS_SQL,
    "profile_duplicate_rows": PROFILE_DUPLICATE_ROWS_SQL,
    "check_staging_tests": CHECK_STAGING_TESTS_SQL,
    "check_warehouse_tests": CHECK_WAREHOUSE_TESTS_SQL,
    "check_warehouse_keys": CHECK_WAREHOUSE_KEYS_SQL,
    "check_fact_foreign_keys": CHECK_FACT_FOREIGN_KEYS_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "ml_features_linear": ML_FEATURES_LINEAR_SQL,
    "ml_split_chronological": ML_SPLIT_CHRONOLOGICAL_SQL,
    "validate_forecast_requests": VALIDATE_FORECAST_REQUESTS_SQL,
})

RETURNS_BY_MONTH_SQL = _q("""
SELECT CAST(date_trunc('month', p_ts) AS DATE) AS month_start_date,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS cancelled_invoices, CAST(count(*) AS BIGINT) AS cancelled_lines,
       CAST(-sum(p_qty) AS BIGINT) AS returned_quantity,
       CAST(-sum(CAST(p_qty AS DECIMAL(10,0)) * p_price) AS DECIMAL(20,2)) AS returned_value
FROM inv_typed
WHERE starts_with(invoice_no, 'C') AND p_ts IS NOT NULL AND p_qty IS NOT NULL AND p_price IS NOT NULL
GROUP BY 1 ORDER BY 1""")
REFERENCE_SQL["returns_by_month"] = RETURNS_BY_MONTH_SQL
