"""Reference SQL (DuckDB dialect) for the sales CSV reports.

The shared ``_RECORDS`` block states the CSV rules: line 1 of a file and
exactly empty lines are skipped; fields are the matches of one tokenising
pattern on ``',' || line``, unquoted; a record is valid with 18 fields, an
integer row_id (optional sign and blanks, 64-bit) and a decimal sales value.
"""

_RECORDS = r"""
WITH tokens AS (
  SELECT file_name, line_no, line,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1),
           lambda t: CASE WHEN starts_with(t, '"')
                     THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                          || regexp_extract(t, '^"((?:[^"]|"")*)"?(.*)$', 2)
                     ELSE t END) AS f
  FROM sales_csv_lines
  WHERE line_no > 1 AND line <> ''),
typed AS (
  SELECT file_name, line_no, line, f,
         CASE WHEN len(f) = 18 AND regexp_matches(f[1], '^[ \t\n\f\r]*[+-]?[0-9]+[ \t\n\f\r]*$')
              THEN TRY_CAST(regexp_extract(f[1], '[+-]?[0-9]+') AS BIGINT) END AS row_id,
         CASE WHEN len(f) = 18 AND regexp_matches(f[18], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(f[18] AS DOUBLE) END AS sales
  FROM tokens),
records AS (
  SELECT *, (len(f) = 18 AND row_id IS NOT NULL AND sales IS NOT NULL) AS valid FROM typed),
valid_rows AS (
  SELECT file_name, line_no, row_id, f[2] AS order_id, f[3] AS order_date, f[4] AS ship_date,
         f[5] AS ship_mode, f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment,
         f[9] AS country, f[10] AS city, f[11] AS state, f[12] AS postal_code, f[13] AS region,
         f[14] AS product_id, f[15] AS category, f[16] AS sub_category, f[17] AS product_name, sales
  FROM records WHERE valid)
"""

_COLUMNS = """row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category, product_name, sales"""

CSV_QUARANTINE_LOAD_SQL = _RECORDS + f"SELECT {_COLUMNS} FROM valid_rows"

CSV_APPEND_RERUN_SQL = _RECORDS + "SELECT row_id, 2 * COUNT(*) AS copies FROM valid_rows GROUP BY row_id"

CSV_ROWS_PER_FILE_SQL = _RECORDS + """
SELECT l.file_name, l.lines, l.blank, COALESCE(r.valid, 0) AS valid, COALESCE(r.invalid, 0) AS invalid
FROM (SELECT file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE line_no > 1 AND line = '') AS blank
      FROM sales_csv_lines GROUP BY file_name) l
LEFT JOIN (SELECT file_name, COUNT(*) FILTER (WHERE valid) AS valid, COUNT(*) FILTER (WHERE NOT valid) AS invalid
           FROM records GROUP BY file_name) r ON l.file_name = r.file_name
"""

_DEDUP = """,
first_rows AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY encode(file_name), line_no) AS rn
                 FROM valid_rows) x WHERE rn = 1)
"""

CSV_RESEND_DEDUP_SQL = _RECORDS + _DEDUP + f"SELECT {_COLUMNS} FROM first_rows"

CSV_SALES_BY_ORDER_DATE_SQL = _RECORDS + _DEDUP + """
SELECT CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN TRY_CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END AS order_day,
       region, COUNT(*) AS records, SUM(sales) AS total_sales
FROM first_rows GROUP BY 1, 2
"""

CSV_SALES_LOAD_SQL = _RECORDS + f"""
SELECT {_COLUMNS} FROM valid_rows WHERE NOT EXISTS (SELECT 1 FROM records WHERE NOT valid)
"""
