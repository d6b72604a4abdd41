"""Reference SQL (DuckDB dialect) for the jobs in ``contracts``.

Each constant states, independently of the Spark code, what the job of the
same name returns with its default parameters, over views named after the
input tables. Tests run both and compare the results.
"""

# Shared stages: packed price split, parsed numbers, end-date value.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TRIM = r"'^\s+|\s+$', '', 'g'"
_LINE_ENDS = r"\n\r\x{0085}\x{2028}\x{2029}"
_ENTRY = '{"MetaTransaction":[{"Ville":"VARCHAR","TypeProd":"VARCHAR","produit":"JSON"}]}'

_STAGES = f"""
r0 AS (
  SELECT *,
    string_split(HTT_TVA, '|')[1] AS htt_text,
    string_split(HTT_TVA, '|')[2] AS tva_text,
    regexp_extract(MetaData, 'Date_End_contrat":"([^"{_LINE_ENDS}]*)"', 1) AS end_value,
    coalesce(json_type(CASE WHEN json_valid(MetaData) THEN MetaData END) = 'OBJECT', false) AS is_object
  FROM {{source}}
),
r1 AS (
  SELECT *,
    regexp_replace(replace(htt_text, ',', '.'), {_TRIM}) AS htt_clean,
    regexp_replace(replace(tva_text, ',', '.'), {_TRIM}) AS tva_clean
  FROM r0
),
r2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(htt_clean, '{_NUMBER}') THEN TRY_CAST(htt_clean AS DOUBLE) END AS htt,
    CASE WHEN regexp_full_match(tva_clean, '{_NUMBER}') THEN TRY_CAST(tva_clean AS DOUBLE) END AS tva,
    CASE WHEN regexp_full_match(end_value, '{_DATE_TIME}')
          AND try_strptime(left(end_value, 10), '%Y-%m-%d') IS NOT NULL
         THEN left(end_value, 10) END AS end_date,
    json_transform(CASE WHEN coalesce(is_object, false) THEN MetaData END, '{_ENTRY}').MetaTransaction AS entries
  FROM r1
),
report AS (
  SELECT *,
    CAST(round(TRY_CAST(CAST(htt + tva * htt AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS TTC,
    end_date AS Date_End_contrat,
    CASE WHEN CAST(end_date AS DATE) < DATE '2025-01-01' THEN 'Expired' ELSE 'Active' END AS Contrat_Status,
    lower(regexp_replace(list_filter(entries, lambda e: e.Ville IS NOT NULL)[1].Ville, {_TRIM})) AS city,
    regexp_replace(list_filter(entries, lambda e: e.TypeProd IS NOT NULL)[1].TypeProd, {_TRIM}) AS raw_type,
    lower(regexp_replace(list_filter(entries, lambda e: e.TypeProd IS NOT NULL)[1].TypeProd, {_TRIM})) AS product_type
  FROM r2
)"""


def report_stages(source: str) -> str:
    """CTEs ending in ``report``: the report columns over relation ``source``."""
    return _STAGES.replace("{source}", source)


REPORT_STAGES_SQL = report_stages("contract_records")


def with_report(body: str) -> str:
    """``body`` preceded by the report stages as CTEs."""
    return f"WITH {REPORT_STAGES_SQL}\n{body}"


_MONEY = "CAST(sum(CAST(TTC AS DECIMAL(38,2))) AS DOUBLE)"

CONTRACT_REPORT_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, TTC, Date_End_contrat, Contrat_Status, source_kind, source_file, "
    "sent_at, received_at FROM report"
)
SPLIT_PRICE_TAX_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, MetaData, source_kind, source_file, sent_at, received_at, "
    "htt_text AS HTT, tva_text AS TVA FROM report"
)
PARSE_DECIMAL_COMMA_SQL = with_report("SELECT Id_Client, HTT_TVA, htt, tva FROM report")
PRICE_INCL_TAX_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, MetaData, source_kind, source_file, sent_at, received_at, TTC FROM report"
)
EXTRACT_METADATA_FIELD_SQL = with_report("SELECT Id_Client, MetaData, end_value AS value FROM report")
CONTRACT_END_DATE_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, source_kind, source_file, sent_at, received_at, Date_End_contrat FROM report"
)
CONTRACT_STATUS_SQL = with_report("SELECT Id_Client, HTT_TVA, Date_End_contrat, Contrat_Status FROM report")
PROJECT_COLUMNS_SQL = "SELECT Id_Client, HTT_TVA FROM contract_records"
FILTER_CLIENT_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, TTC, Date_End_contrat, Contrat_Status, source_kind, source_file, "
    "sent_at, received_at FROM report "
    r"WHERE regexp_full_match(regexp_replace(Id_Client, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') "
    r"AND TRY_CAST(regexp_replace(Id_Client, '^\s+|\s+$', '', 'g') AS DECIMAL(38,0)) = 10001"
)
COUNT_NON_EMPTY_SQL = "SELECT count(*) AS row_count FROM contract_records"
PREVIEW_ROWS_SQL = with_report(
    "SELECT CAST(row_number() OVER (ORDER BY Id_Client NULLS FIRST, sent_at NULLS FIRST, "
    "received_at NULLS FIRST, source_file NULLS FIRST, HTT_TVA NULLS FIRST, Date_End_contrat NULLS FIRST) AS INTEGER) AS rank, "
    "Id_Client, HTT_TVA, TTC, Date_End_contrat, Contrat_Status, source_file, sent_at, received_at "
    "FROM report ORDER BY rank LIMIT 20"
)
STATUS_COUNTS_SQL = with_report("SELECT Contrat_Status, count(*) AS rows FROM report GROUP BY 1")
STATUS_BY_CITY_SQL = with_report("SELECT city, Contrat_Status, count(*) AS rows FROM report GROUP BY 1, 2")
TTC_BY_CITY_SQL = with_report(
    f"SELECT city, count(*) AS rows, count(TTC) AS priced, {_MONEY} AS ttc_sum, "
    f"{_MONEY} / nullif(count(TTC), 0) AS ttc_avg FROM report GROUP BY 1"
)
TTC_BY_PRODUCT_TYPE_SQL = with_report(
    f"SELECT product_type, count(*) AS rows, count(TTC) AS priced, {_MONEY} AS ttc_sum, "
    f"{_MONEY} / nullif(count(TTC), 0) AS ttc_avg FROM report GROUP BY 1"
)
CITY_PRODUCT_MATRIX_SQL = with_report(
    f"SELECT city, product_type, count(*) AS rows, {_MONEY} AS ttc_sum FROM report GROUP BY 1, 2"
)
EXPIRY_MONTH_HISTOGRAM_SQL = with_report(
    f"SELECT left(Date_End_contrat, 7) AS end_month, count(*) AS rows, {_MONEY} AS ttc_sum FROM report GROUP BY 1"
)
TAX_RATE_DISTRIBUTION_SQL = with_report(
    "SELECT tva, count(*) AS rows, count(TTC) AS priced FROM report GROUP BY 1"
)
PRICE_FAILURE_REASONS_SQL = with_report(
    "SELECT CASE WHEN HTT_TVA IS NULL THEN 'missing' WHEN HTT_TVA = '' THEN 'empty' "
    "WHEN strpos(HTT_TVA, '|') = 0 THEN 'no_rate' WHEN htt IS NULL THEN 'bad_net' "
    "WHEN tva IS NULL THEN 'bad_rate' ELSE 'ok' END AS reason, count(*) AS rows FROM report GROUP BY 1"
)
DATE_FAILURE_REASONS_SQL = with_report(
    "SELECT CASE WHEN MetaData IS NULL THEN 'missing' "
    "WHEN strpos(MetaData, 'Date_End_contrat\":\"') = 0 THEN 'no_key' "
    "WHEN end_date IS NULL THEN 'bad_format' ELSE 'ok' END AS reason, count(*) AS rows FROM report GROUP BY 1"
)
DECIMAL_SEPARATOR_USAGE_SQL = (
    "SELECT source_kind, CASE WHEN HTT_TVA IS NULL THEN 'null' "
    "WHEN strpos(HTT_TVA, ',') > 0 AND strpos(HTT_TVA, '.') > 0 THEN 'both' "
    "WHEN strpos(HTT_TVA, ',') > 0 THEN 'comma' WHEN strpos(HTT_TVA, '.') > 0 THEN 'point' "
    "ELSE 'none' END AS style, count(*) AS rows FROM contract_records GROUP BY 1, 2"
)
_PRODUCTS = with_report(
    """, listed AS (
  SELECT row_number() OVER () AS rid,
    flatten(list_transform(entries, lambda e:
      CASE WHEN json_type(e.produit) = 'ARRAY' THEN json_transform(e.produit, '["VARCHAR"]')
           WHEN e.produit IS NULL THEN []::VARCHAR[]
           ELSE [e.produit ->> '$'] END)) AS items
  FROM report WHERE entries IS NOT NULL
), items AS (
  SELECT rid, regexp_replace(item, '^\\s+|\\s+$', '', 'g') AS product
  FROM (SELECT rid, unnest(items) AS item FROM listed)
  WHERE item IS NOT NULL AND regexp_replace(item, '^\\s+|\\s+$', '', 'g') <> ''
)
"""
)
PRODUCT_COUNTS_SQL = (
    _PRODUCTS
    + "SELECT product, count(*) AS occurrences, count(DISTINCT rid) AS contracts FROM items GROUP BY 1"
)
CLIENT_CONTRACT_SUMMARY_SQL = with_report(
    f"SELECT Id_Client, count(*) AS rows, {_MONEY} AS ttc_sum, "
    "count(*) FILTER (WHERE Contrat_Status = 'Active') AS active_rows, "
    "count(*) FILTER (WHERE Contrat_Status = 'Expired') AS expired_rows, "
    "min(Date_End_contrat) AS first_end, max(Date_End_contrat) AS last_end, max(sent_at) AS last_sent "
    "FROM report GROUP BY 1"
)
TOP_CLIENTS_BY_TTC_SQL = with_report(
    f", totals AS (SELECT Id_Client, {_MONEY} AS ttc_sum, count(*) AS rows FROM report GROUP BY 1) "
    "SELECT CAST(row_number() OVER (ORDER BY ttc_sum DESC, Id_Client) AS INTEGER) AS rank, Id_Client, ttc_sum, rows "
    "FROM totals WHERE ttc_sum IS NOT NULL ORDER BY rank LIMIT 10"
)
CLIENTS_MULTIPLE_CITIES_SQL = with_report(
    ", pairs AS (SELECT DISTINCT Id_Client, city FROM report WHERE city IS NOT NULL) "
    "SELECT Id_Client, CAST(count(*) AS INTEGER) AS city_count, list_sort(list(city)) AS cities "
    "FROM pairs GROUP BY 1 HAVING count(*) >= 2"
)
ARRIVAL_DAILY_COUNTS_SQL = (
    "SELECT CAST(received_at AS DATE) AS day, source_kind, count(*) AS rows, "
    "count(DISTINCT Id_Client) AS clients, "
    "count(*) FILTER (WHERE epoch(received_at) - epoch(sent_at) > 86400) AS late_rows "
    "FROM contract_records GROUP BY 1, 2"
)
LATE_ARRIVALS_SQL = (
    "SELECT Id_Client, source_file, sent_at, received_at, "
    "CAST(epoch(received_at) - epoch(sent_at) AS DOUBLE) / 3600.0 AS delay_hours "
    "FROM contract_records WHERE epoch(received_at) - epoch(sent_at) > 86400"
)
EXPIRING_CONTRACTS_WINDOW_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, TTC, Date_End_contrat, "
    "CAST(CAST(Date_End_contrat AS DATE) - DATE '2025-01-01' AS INTEGER) AS days_left, source_file, received_at "
    "FROM report WHERE CAST(Date_End_contrat AS DATE) >= DATE '2025-01-01' "
    "AND CAST(Date_End_contrat AS DATE) < DATE '2025-01-01' + INTERVAL 90 DAY"
)
STATUS_CHANGE_BETWEEN_DATES_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, Date_End_contrat, 'Active' AS status_from, 'Expired' AS status_to "
    "FROM report WHERE CAST(Date_End_contrat AS DATE) >= DATE '2025-01-01' "
    "AND CAST(Date_End_contrat AS DATE) < DATE '2026-01-01'"
)
MONTHLY_STATUS_SNAPSHOTS_SQL = with_report(
    ", months AS (SELECT CAST(make_date(2025, m, 1) AS DATE) AS as_of FROM range(1, 13) t(m)), "
    "labelled AS (SELECT as_of, CASE WHEN CAST(Date_End_contrat AS DATE) < as_of THEN 'Expired' ELSE 'Active' END AS Contrat_Status "
    "FROM report, months) "
    "SELECT as_of, Contrat_Status, count(*) AS rows FROM labelled GROUP BY 1, 2"
)
METADATA_KEY_INVENTORY_SQL = with_report(
    """, obj AS (
  SELECT row_number() OVER () AS rid, MetaData, is_object FROM report
), good AS (
  SELECT rid, CAST(MetaData AS JSON) AS j FROM obj WHERE coalesce(is_object, false)
), paths AS (
  SELECT rid, unnest(json_keys(j)) AS key_path FROM good
  UNION ALL
  SELECT rid, 'MetaTransaction.' || unnest(json_keys(CASE WHEN json_type(e) = 'OBJECT' THEN e END)) FROM (
    SELECT rid, unnest(CAST(CASE WHEN json_type(j, '$.MetaTransaction') = 'ARRAY'
                                 THEN json_extract(j, '$.MetaTransaction') END AS JSON[])) AS e
    FROM good
  )
)
SELECT key_path, count(DISTINCT rid) AS rows FROM paths GROUP BY 1
UNION ALL
SELECT NULL AS key_path, count(*) AS rows FROM obj WHERE NOT coalesce(is_object, false) HAVING count(*) > 0"""
)
DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM contract_records"
EXACT_DUPLICATE_RECORDS_SQL = (
    "SELECT Id_Client, HTT_TVA, MetaData, source_kind, source_file, sent_at, received_at, count(*) AS copies "
    "FROM contract_records GROUP BY ALL HAVING count(*) >= 2"
)
CONFLICTING_CLIENT_RECORDS_SQL = (
    "SELECT Id_Client, count(DISTINCT (HTT_TVA, MetaData)) AS versions, count(*) AS rows, "
    "min(sent_at) AS first_sent, max(sent_at) AS last_sent FROM contract_records GROUP BY 1 "
    "HAVING count(DISTINCT (HTT_TVA, MetaData)) >= 2"
)
RECORD_VERSIONS_SQL = with_report(
    """, d AS (SELECT DISTINCT Id_Client, HTT_TVA, MetaData, source_kind, source_file, sent_at, received_at, TTC FROM report),
v AS (
  SELECT Id_Client, sent_at, received_at, HTT_TVA, TTC,
    row_number() OVER w AS version, lag(TTC) OVER w AS previous_ttc
  FROM d
  WINDOW w AS (PARTITION BY Id_Client ORDER BY sent_at NULLS FIRST, received_at NULLS FIRST,
               HTT_TVA NULLS FIRST, MetaData NULLS FIRST, source_file NULLS FIRST, source_kind NULLS FIRST)
)
SELECT Id_Client, CAST(version AS INTEGER) AS version, sent_at, received_at, HTT_TVA, TTC, previous_ttc FROM v"""
)
CURRENT_CONTRACT_UPSERT_SQL = with_report(
    """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Id_Client ORDER BY sent_at DESC, received_at DESC,
    HTT_TVA DESC NULLS LAST, MetaData DESC NULLS LAST) AS rn FROM report
)
SELECT Id_Client, HTT_TVA, TTC, Date_End_contrat, Contrat_Status, sent_at, received_at FROM ranked WHERE rn = 1"""
)
CONTRACT_VALIDATION_QUARANTINE_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, MetaData, source_file, received_at, "
    "TTC IS NOT NULL AND Date_End_contrat IS NOT NULL AS is_valid, "
    "list_filter([CASE WHEN TTC IS NULL THEN 'price' END, CASE WHEN Date_End_contrat IS NULL THEN 'end_date' END], lambda r: r IS NOT NULL) AS reasons "
    "FROM report"
)
_ONE_MARK = (
    "CASE WHEN contains({0}, ',') AND contains({0}, '.') THEN "
    "CASE WHEN instr(reverse({0}), ',') < instr(reverse({0}), '.') THEN replace({0}, '.', '') ELSE replace({0}, ',', '') END "
    "ELSE {0} END"
)
QUARANTINE_REPAIR_SQL = with_report(
    rf""", again AS (
  SELECT *, {_ONE_MARK.format("htt_text")} AS net_again,
    regexp_replace({_ONE_MARK.format("tva_text")}, '%\s*$', '') AS rate_again,
    CASE WHEN regexp_matches(tva_text, '%\s*$') THEN 100 ELSE 1 END AS part,
    regexp_extract(MetaData, 'Date_End_contrat"\s*:\s*"([^"{_LINE_ENDS}]*)"', 1) AS value_again
  FROM report WHERE TTC IS NULL OR end_date IS NULL
),
numbers AS (
  SELECT *, regexp_replace(replace(net_again, ',', '.'), {_TRIM}) AS net, regexp_replace(replace(rate_again, ',', '.'), {_TRIM}) AS rate,
    CASE WHEN regexp_full_match(value_again, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T]([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?')
      THEN strftime(try_strptime(regexp_extract(value_again, '^[0-9-]+'), '%Y-%m-%d'), '%Y-%m-%d') END AS date_again
  FROM again
),
prices AS (
  SELECT *, CASE WHEN regexp_full_match(net, '{_NUMBER}') THEN TRY_CAST(net AS DOUBLE) END AS n,
    CASE WHEN regexp_full_match(rate, '{_NUMBER}') THEN TRY_CAST(rate AS DOUBLE) END / part AS r
  FROM numbers
),
repaired AS (
  SELECT * EXCLUDE (TTC, end_date),
    coalesce(TTC, CAST(round(TRY_CAST(CAST(n + r * n AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)) AS TTC,
    coalesce(end_date, date_again) AS end_date
  FROM prices
)
SELECT Id_Client, HTT_TVA, MetaData, source_kind, source_file, sent_at, received_at, TTC, end_date AS Date_End_contrat,
  CASE WHEN CAST(end_date AS DATE) < DATE '2025-01-01' THEN 'Expired' ELSE 'Active' END AS Contrat_Status,
  list_filter([CASE WHEN TTC IS NULL THEN 'price' END, CASE WHEN end_date IS NULL THEN 'end_date' END], lambda r: r IS NOT NULL) AS reasons
FROM repaired"""
)
EXPECTED_VALUES_CHECK_SQL = with_report(
    """, exp AS (SELECT row_number() OVER () AS rid, * FROM expected_values),
j AS (
  SELECT exp.rid, exp.Id_Client, exp.as_of, r.Id_Client AS hit,
    r.TTC IS NOT DISTINCT FROM exp.TTC AS t_ok,
    r.Date_End_contrat IS NOT DISTINCT FROM exp.Date_End_contrat AS e_ok,
    (CASE WHEN CAST(r.Date_End_contrat AS DATE) < exp.as_of THEN 'Expired' ELSE 'Active' END)
      IS NOT DISTINCT FROM exp.Contrat_Status AS s_ok
  FROM exp LEFT JOIN report r ON r.Id_Client = exp.Id_Client
)
SELECT Id_Client, as_of, count(hit) AS matched_rows,
  count(hit) FILTER (WHERE t_ok) AS ttc_matches,
  count(hit) FILTER (WHERE e_ok) AS end_matches,
  count(hit) FILTER (WHERE s_ok) AS status_matches,
  count(hit) > 0 AND count(hit) FILTER (WHERE t_ok) = count(hit)
    AND count(hit) FILTER (WHERE e_ok) = count(hit) AND count(hit) FILTER (WHERE s_ok) = count(hit) AS passed
FROM j GROUP BY rid, Id_Client, as_of"""
)
PARTITIONED_REPORT_EXPORT_SQL = with_report(
    "SELECT Id_Client, HTT_TVA, TTC, Date_End_contrat, Contrat_Status, "
    "TRY_CAST(left(Date_End_contrat, 4) AS INTEGER) AS end_year, source_file, received_at FROM report"
)
SOURCE_FILE_QUALITY_SQL = with_report(
    """, grouped AS (
  SELECT Id_Client, HTT_TVA, MetaData, source_kind, source_file, sent_at, received_at,
    count(*) AS n, any_value(TTC) IS NOT NULL AS priced, any_value(Date_End_contrat) IS NOT NULL AS dated
  FROM report GROUP BY ALL
)
SELECT source_file, source_kind, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
  CAST(sum(CASE WHEN priced THEN n ELSE 0 END) AS BIGINT) AS priced_rows,
  CAST(sum(CASE WHEN dated THEN n ELSE 0 END) AS BIGINT) AS dated_rows,
  count(DISTINCT Id_Client) AS clients
FROM grouped GROUP BY source_file, source_kind"""
)
MONTHLY_SENT_VALUE_SQL = with_report(
    f"SELECT strftime(sent_at, '%Y-%m') AS sent_month, source_kind, count(*) AS rows, count(TTC) AS priced, "
    f"{_MONEY} AS ttc_sum, count(DISTINCT Id_Client) AS clients FROM report GROUP BY 1, 2"
)
CLIENT_RENEWALS_SQL = with_report(
    """, dates AS (SELECT DISTINCT Id_Client, Date_End_contrat AS d FROM report),
pairs AS (
  SELECT Id_Client, d,
    lead(d) OVER (PARTITION BY Id_Client ORDER BY d NULLS FIRST) AS nxt,
    max(d) OVER (PARTITION BY Id_Client) AS last_end
  FROM dates
)
SELECT Id_Client, count(*) AS renewals, min(d) AS first_expired_end, max(last_end) AS last_end,
  avg(CAST(nxt AS DATE) - CAST(d AS DATE)) AS avg_gap_days
FROM pairs WHERE CAST(d AS DATE) < DATE '2025-01-01' AND nxt IS NOT NULL GROUP BY Id_Client"""
)
VALUE_AT_RISK_BY_CITY_SQL = with_report(
    f"SELECT city, product_type, count(*) AS rows, {_MONEY} AS ttc_sum, count(DISTINCT Id_Client) AS clients "
    "FROM report WHERE CAST(Date_End_contrat AS DATE) >= DATE '2025-01-01' "
    "AND CAST(Date_End_contrat AS DATE) < DATE '2025-01-01' + INTERVAL 90 DAY GROUP BY 1, 2"
)
CLIENT_CHURN_BY_CITY_SQL = with_report(
    """, kept AS (SELECT DISTINCT Id_Client FROM report WHERE Contrat_Status = 'Active'),
before AS (
  SELECT DISTINCT city, Id_Client FROM report
  WHERE Date_End_contrat IS NULL OR CAST(Date_End_contrat AS DATE) >= DATE '2024-01-01'
)
SELECT city, count(*) AS active_before, count(*) FILTER (kept.Id_Client IS NULL) AS churned,
  count(*) FILTER (kept.Id_Client IS NULL) / count(*) AS churn_share
FROM before LEFT JOIN kept ON kept.Id_Client = before.Id_Client GROUP BY city"""
)
_LATEST = """SELECT * FROM report WHERE received_at < TIMESTAMP '{before}'
  QUALIFY row_number() OVER (PARTITION BY Id_Client ORDER BY sent_at DESC, received_at DESC,
    HTT_TVA DESC NULLS LAST, MetaData DESC NULLS LAST) = 1"""
CONTRACT_CHANGE_FEED_SQL = with_report(
    f""", old AS ({_LATEST.format(before="2024-10-01")}), new AS ({_LATEST.format(before="2024-11-01")})
SELECT new.Id_Client, CASE WHEN old.Id_Client IS NULL THEN 'insert' ELSE 'update' END AS change,
  new.HTT_TVA, new.TTC, new.Date_End_contrat, new.Contrat_Status, old.HTT_TVA AS old_HTT_TVA, old.TTC AS old_TTC,
  old.Date_End_contrat AS old_Date_End_contrat, old.Contrat_Status AS old_Contrat_Status
FROM new LEFT JOIN old ON old.Id_Client = new.Id_Client
WHERE old.Id_Client IS NULL OR (new.HTT_TVA, new.TTC, new.Date_End_contrat, new.Contrat_Status)
  IS DISTINCT FROM (old.HTT_TVA, old.TTC, old.Date_End_contrat, old.Contrat_Status)"""
)
PRODUCT_TYPE_SPELLING_VARIANTS_NOTE = (
    "Folding needs Unicode decomposition; checked in tests against Python's unicodedata."
)
CLIENT_RECORD_LINKAGE_NOTE = "Checked in tests against a union-find over the same links."
