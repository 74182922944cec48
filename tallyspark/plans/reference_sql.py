"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a plain SQL statement over the input tables registered as
views under their own names. They are written independently of the Spark
plans - row_number windows and NOT IN where the jobs use keep-first
aggregations and anti-joins - so the test suite can compare the two.
"""

from __future__ import annotations

from tallyspark.schemas import REQUIRED_HEADER

# DuckDB has no Unicode-aware strip; labels in the inputs only carry spaces and tabs.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_ISO = ("(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)")


def _norm(x: str) -> str:
    return "lower(" + _TRIM.format(x=x) + ")"


def _iso(x: str) -> str:
    return "coalesce(" + _ISO.format(x=x) + ", false)"


_REQ = "[" + ", ".join(f"'{n}'" for n in REQUIRED_HEADER) + "]"
_VALID = " AND ".join(
    f"len(list_filter(names, lambda x: x = '{n}')) = 1" for n in REQUIRED_HEADER)

_STATEMENT_CTES = f"""
discovered AS (
  SELECT file_name, header_line, received_at, string_split(header_line, ',') AS names
  FROM statement_files WHERE lower(file_name) LIKE '%csv'
),
verdict AS (
  SELECT file_name, ({_VALID}) AS valid,
         list_sort(list_filter({_REQ}, lambda r: NOT list_contains(names, r))) AS missing,
         list_sort(list_filter(names, lambda n: NOT list_contains({_REQ}, n))) AS extra
  FROM discovered
),
lines AS (
  SELECT r.*, v.valid FROM statement_rows r JOIN verdict v ON r.source_file = v.file_name
),
viol AS (
  SELECT source_file, line_no, '*' AS "column", 'header' AS rule, NULL::VARCHAR AS value
    FROM lines WHERE NOT valid
  UNION ALL SELECT source_file, line_no, 'transaction_date', 'null', NULL
    FROM lines WHERE valid AND transaction_date IS NULL
  UNION ALL SELECT source_file, line_no, 'transaction_date', 'format', transaction_date
    FROM lines WHERE valid AND transaction_date IS NOT NULL AND NOT {_iso('transaction_date')}
  UNION ALL SELECT source_file, line_no, 'posted_date', 'null', NULL
    FROM lines WHERE valid AND posted_date IS NULL
  UNION ALL SELECT source_file, line_no, 'card_no', 'null', NULL
    FROM lines WHERE valid AND card_no IS NULL
  UNION ALL SELECT source_file, line_no, 'card_no', 'format', card_no
    FROM lines WHERE valid AND card_no IS NOT NULL AND NOT regexp_full_match(card_no, '[0-9]+')
  UNION ALL SELECT source_file, line_no, 'description', 'null', NULL
    FROM lines WHERE valid AND description IS NULL
  UNION ALL SELECT source_file, line_no, 'category', 'null', NULL
    FROM lines WHERE valid AND category IS NULL
  UNION ALL SELECT source_file, line_no, 'debit', 'format', debit
    FROM lines WHERE valid AND debit IS NOT NULL
     AND NOT regexp_full_match(debit, '-?[0-9]+([.][0-9]{{1,2}})?')
  UNION ALL SELECT source_file, line_no, 'credit', 'format', credit
    FROM lines WHERE valid AND credit IS NOT NULL
     AND NOT regexp_full_match(credit, '-?[0-9]+([.][0-9]{{1,2}})?')
),
accepted AS (
  SELECT * FROM lines WHERE valid AND source_file NOT IN (SELECT source_file FROM viol)
),
clean AS (
  SELECT source_file, line_no, transaction_date AS date, CAST(card_no AS BIGINT) AS card_number,
         lower(description) AS business_or_person_original,
         lower(category) AS category_original,
         CAST(debit AS DECIMAL(18,2)) AS debit, CAST(credit AS DECIMAL(18,2)) AS credit,
         regexp_replace(lower(description), '[\\p{{Nd}}#]+', '', 'g') AS business_or_person
  FROM accepted WHERE debit IS NOT NULL
),
seq AS (
  SELECT *, CAST(row_number() OVER (
      PARTITION BY source_file, date, card_number, business_or_person_original, debit
      ORDER BY line_no) AS BIGINT) AS sequence
  FROM clean
)"""

_LABEL_CTES = f"""
cats AS (SELECT DISTINCT category FROM categories),
map_ranked AS (
  SELECT coalesce(m.business_or_person, '') AS bp, c.category, m.label_id,
         row_number() OVER (PARTITION BY coalesce(m.business_or_person, '')
                            ORDER BY m.label_id) AS rn
  FROM merchant_labels m JOIN cats c ON {_norm('m.category')} = c.category
),
map_label AS (
  SELECT bp, category,
         (SELECT count(DISTINCT category) FROM map_ranked x WHERE x.bp = r.bp) AS n_labels
  FROM map_ranked r WHERE rn = 1
),
override_label AS (
  SELECT bp, category, entered_at FROM (
    SELECT o.business_or_person AS bp, c.category, o.entered_at,
           row_number() OVER (PARTITION BY o.business_or_person
                              ORDER BY o.entered_at DESC, o.override_id DESC) AS rn
    FROM label_overrides o JOIN cats c ON {_norm('o.category')} = c.category) WHERE rn = 1
),
answer_label AS (
  SELECT bp, category, answer_id, answered_at FROM (
    SELECT a.business_or_person AS bp, c.category, a.answer_id, a.answered_at,
           row_number() OVER (PARTITION BY a.business_or_person
                              ORDER BY a.answered_at, a.answer_id) AS rn
    FROM classifier_answers a JOIN cats c ON {_norm('a.answer')} = c.category
    WHERE a.error IS NULL) WHERE rn = 1
),
resolved AS (
  SELECT bp, category, source FROM (
    SELECT *, row_number() OVER (PARTITION BY bp ORDER BY pr) AS rn FROM (
      SELECT bp, category, 'override' AS source, 0 AS pr FROM override_label
      UNION ALL SELECT bp, category, 'map', 1 FROM map_label
      UNION ALL SELECT bp, category, 'classifier', 2 FROM answer_label)) WHERE rn = 1
)"""

_LEDGER_COLS = ("date, card_number, business_or_person_original, category_original, debit, "
                "credit, business_or_person, category, sequence")

_BATCH_CTE = """
batch AS (
  SELECT s.*, r.category FROM seq s JOIN resolved r ON s.business_or_person = r.bp
)"""

_STORED = f"""
  SELECT date, card_number, business_or_person_original, category_original, debit, credit,
         coalesce(business_or_person, '') AS business_or_person, category, sequence
  FROM ledger_history"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


STATEMENT_HEADER_CHECK_SQL = _with(_STATEMENT_CTES) + "SELECT file_name, valid, missing, extra FROM verdict"

STATEMENT_SCAN_SQL = _with(_STATEMENT_CTES) + """
SELECT line_id, source_file, line_no, transaction_date, posted_date,
       CASE WHEN regexp_full_match(card_no, '[+-]?[0-9]+') THEN TRY_CAST(card_no AS BIGINT) END
         AS card_number,
       description, category,
       CASE WHEN regexp_full_match(debit, '-?[0-9]+([.][0-9]{1,2})?')
            THEN TRY_CAST(debit AS DECIMAL(18,2)) END AS debit,
       CASE WHEN regexp_full_match(credit, '-?[0-9]+([.][0-9]{1,2})?')
            THEN TRY_CAST(credit AS DECIMAL(18,2)) END AS credit
FROM lines WHERE valid"""

STATEMENT_VIOLATIONS_SQL = _with(_STATEMENT_CTES) + 'SELECT source_file, line_no, "column", rule, value FROM viol'

CLEAN_STATEMENTS_SQL = _with(_STATEMENT_CTES) + """
SELECT source_file, line_no, date, card_number, business_or_person_original, category_original,
       debit, credit, business_or_person FROM clean"""

OCCURRENCE_SEQUENCE_SQL = _with(_STATEMENT_CTES) + "SELECT source_file, line_no, sequence FROM seq"

MERCHANT_LOOKUP_SQL = _with(_STATEMENT_CTES, _LABEL_CTES) + """
SELECT c.source_file, c.line_no, c.business_or_person, c.category_original, m.category
FROM clean c LEFT JOIN map_label m ON c.business_or_person = m.bp"""

LEDGER_DEDUP_SQL = _with(_STATEMENT_CTES, _LABEL_CTES) + f"""
SELECT k.date, k.card_number, k.business_or_person_original, k.category_original, k.debit,
       k.credit, k.business_or_person, m.category, k.sequence, k.source_file, k.line_no
FROM (SELECT *, row_number() OVER (
        PARTITION BY date, business_or_person_original, debit, sequence
        ORDER BY source_file, line_no) AS rn FROM seq) k
LEFT JOIN map_label m ON k.business_or_person = m.bp
WHERE k.rn = 1"""

MERCHANT_MAP_DEDUP_SQL = _with(_LABEL_CTES) + "SELECT bp AS business_or_person, category, n_labels FROM map_label"

APPLY_OVERRIDES_SQL = _with(_LABEL_CTES) + "SELECT bp AS business_or_person, category, entered_at FROM override_label"

ACCEPTED_ANSWERS_SQL = _with(_LABEL_CTES) + """
SELECT a.bp AS business_or_person, a.category, a.answer_id, a.answered_at,
       (SELECT count(*) FROM classifier_answers x WHERE x.business_or_person = a.bp) AS n_calls
FROM answer_label a"""

MERCHANT_MAP_UPDATE_SQL = _with(_LABEL_CTES) + "SELECT bp AS business_or_person, category, source FROM resolved"

CLASSIFIER_REQUESTS_SQL = _with(_STATEMENT_CTES, _LABEL_CTES) + """
SELECT business_or_person, min(business_or_person_original) AS description, count(*) AS n_rows
FROM clean
WHERE business_or_person NOT IN (SELECT bp FROM map_label)
  AND business_or_person NOT IN (SELECT bp FROM override_label)
GROUP BY business_or_person"""

_REVIEW_CTE = """
review AS (
  SELECT c.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM classifier_answers a
                          WHERE a.business_or_person = c.business_or_person) THEN 'unasked'
         WHEN NOT EXISTS (SELECT 1 FROM classifier_answers a
                          WHERE a.business_or_person = c.business_or_person
                            AND a.error IS NULL) THEN 'failed'
         ELSE 'invalid' END AS reason
  FROM clean c WHERE c.business_or_person NOT IN (SELECT bp FROM resolved)
)"""

REVIEW_QUEUE_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _REVIEW_CTE) + """
SELECT source_file, line_no, business_or_person, business_or_person_original, category_original,
       debit, reason FROM review"""

PENDING_BY_MERCHANT_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _REVIEW_CTE) + """
SELECT business_or_person, min(reason) AS reason, count(*) AS n_rows,
       CAST(sum(debit) AS DECIMAL(28,2)) AS spend,
       min(substr(date, 1, 10)) AS first_date, max(substr(date, 1, 10)) AS last_date
FROM review GROUP BY business_or_person"""

CATEGORIZATION_CYCLE_SQL = _with(_STATEMENT_CTES, _LABEL_CTES) + """
SELECT c.business_or_person, r.category, coalesce(r.source, 'pending') AS source, count(*) AS n_rows
FROM clean c LEFT JOIN resolved r ON c.business_or_person = r.bp
GROUP BY c.business_or_person, r.category, r.source"""

CARD_STATEMENT_INGEST_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _BATCH_CTE) + f"""
SELECT {_LEDGER_COLS}, source_file, line_no FROM batch"""

HISTORY_UPSERT_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _BATCH_CTE) + f"""
SELECT {_LEDGER_COLS} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY date, business_or_person_original, debit, sequence
      ORDER BY pr, f, k) AS rn
  FROM (SELECT {_LEDGER_COLS}, 0 AS pr, source_file AS f, line_no AS k FROM batch
        UNION ALL
        SELECT *, 1, NULL, NULL FROM ({_STORED}))) WHERE rn = 1"""

STATEMENT_FILE_SUMMARY_SQL = _with(_STATEMENT_CTES) + f"""
SELECT d.file_name,
  (SELECT count(*) FROM statement_rows r WHERE r.source_file = d.file_name) AS n_lines,
  (SELECT count(*) FROM statement_rows r WHERE r.source_file = d.file_name
     AND r.debit IS NOT NULL) AS n_debit,
  (SELECT count(*) FROM statement_rows r WHERE r.source_file = d.file_name
     AND r.debit IS NULL AND r.credit IS NOT NULL) AS n_credit_only,
  (SELECT count(*) FROM viol v WHERE v.source_file = d.file_name) AS n_violations,
  (SELECT count(*) FROM viol v WHERE v.source_file = d.file_name) = 0 AS accepted,
  (SELECT min(transaction_date) FROM statement_rows r WHERE r.source_file = d.file_name
     AND {_iso('r.transaction_date')}) AS min_date,
  (SELECT max(transaction_date) FROM statement_rows r WHERE r.source_file = d.file_name
     AND {_iso('r.transaction_date')}) AS max_date
FROM discovered d"""

OVERLAP_IMPORT_AUDIT_SQL = _with(_STATEMENT_CTES) + """
SELECT date, business_or_person_original, debit, sequence,
       count(DISTINCT source_file) AS n_files,
       list_sort(list_distinct(list(source_file))) AS files,
       min(source_file) AS kept_file
FROM seq GROUP BY date, business_or_person_original, debit, sequence
HAVING count(DISTINCT source_file) >= 2"""

REPEAT_PURCHASES_SQL = _with(_STATEMENT_CTES) + """
SELECT source_file, date, card_number, business_or_person_original, debit, count(*) AS n_rows
FROM seq GROUP BY source_file, date, card_number, business_or_person_original, debit
HAVING count(*) >= 2"""

CROSS_CARD_COLLISIONS_SQL = _with(_STATEMENT_CTES) + """
SELECT date, business_or_person_original, debit, sequence,
       list_sort(list_distinct(list(card_number))) AS cards
FROM seq GROUP BY date, business_or_person_original, debit, sequence
HAVING count(DISTINCT card_number) >= 2"""

FILE_OVERLAP_PAIRS_SQL = _with(_STATEMENT_CTES) + """
, k AS (SELECT DISTINCT date, business_or_person_original, debit, sequence, source_file FROM seq)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared
FROM k a JOIN k b
  ON a.date = b.date AND a.business_or_person_original = b.business_or_person_original
 AND a.debit = b.debit AND a.sequence = b.sequence AND a.source_file < b.source_file
GROUP BY 1, 2"""

CREDITS_BY_MONTH_SQL = _with(_STATEMENT_CTES) + """
SELECT substr(transaction_date, 1, 7) AS month, lower(category) AS category,
       CAST(sum(CAST(credit AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_credit,
       count(*) AS n_lines
FROM accepted WHERE debit IS NULL GROUP BY 1, 2"""

POSTING_LAG_PROFILE_SQL = _with(_STATEMENT_CTES) + f"""
SELECT lower(category) AS category,
       CAST(date_diff('day', CAST(transaction_date AS DATE), CAST(posted_date AS DATE)) AS INT)
         AS lag_days,
       count(*) AS n_lines
FROM statement_rows WHERE source_file IN (SELECT file_name FROM discovered)
  AND {_iso('transaction_date')} AND {_iso('posted_date')}
GROUP BY 1, 2"""

LATE_STATEMENT_FILES_SQL = _with(_STATEMENT_CTES) + f"""
SELECT * FROM (
  SELECT d.file_name, max(r.transaction_date) AS latest_date, d.received_at,
         CAST(date_diff('day', CAST(max(r.transaction_date) AS DATE),
              CAST(timezone('UTC', d.received_at) AS DATE)) AS INT) AS lag_days
  FROM discovered d JOIN statement_rows r ON r.source_file = d.file_name
  WHERE {_iso('r.transaction_date')}
  GROUP BY d.file_name, d.received_at) WHERE lag_days > 60"""

CATEGORY_LIST_SQL = "SELECT category, min(note) AS note FROM categories GROUP BY category"

CATEGORY_MEMBERSHIP_CHECK_SQL = f"""
SELECT label_id, business_or_person, category,
       {_norm('category')} IN (SELECT category FROM categories) AS fixable
FROM merchant_labels WHERE category NOT IN (SELECT category FROM categories)"""

MERCHANT_LABEL_CONFLICTS_SQL = _with(_LABEL_CTES) + f"""
, valid AS (
  SELECT m.business_or_person, c.category, m.label_id
  FROM merchant_labels m JOIN cats c ON {_norm('m.category')} = c.category)
SELECT business_or_person, list_sort(list_distinct(list(category))) AS labels,
       arg_min(category, label_id) AS chosen
FROM valid GROUP BY business_or_person HAVING count(DISTINCT category) >= 2"""

LEDGER_VIOLATIONS_SQL = f"""
WITH h AS (SELECT * FROM ledger_history)
SELECT date, business_or_person_original, debit, sequence, "column", rule, value FROM (
  {' UNION ALL '.join(
      f"SELECT *, '{c}' AS \"column\", 'null' AS rule, NULL::VARCHAR AS value FROM h WHERE {c} IS NULL"
      for c in ['date', 'card_number', 'business_or_person_original', 'category_original',
                'business_or_person', 'category', 'sequence'])}
  UNION ALL SELECT *, 'date', 'format', date FROM h
    WHERE date IS NOT NULL AND NOT {_iso('substr(date, 1, 10)')}
  UNION ALL SELECT *, 'category', 'category', category FROM h
    WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM categories)
  UNION ALL SELECT *, 'sequence', 'range', CAST(sequence AS VARCHAR) FROM h WHERE sequence < 1)"""

CATEGORY_ENRICH_SQL = f"""
SELECT h.*, n.note FROM ledger_history h
LEFT JOIN (SELECT category, min(note) AS note FROM categories GROUP BY category) n
  ON h.category = n.category"""

# ---------------------------------------------------------------- cash

_CASH_CTES = """
parsed AS (
  SELECT response_id, fetched_at, body,
         coalesce(json_valid(body) AND json_type(body, '$.results') = 'ARRAY', false) AS valid
  FROM cash_responses
),
recs AS (
  SELECT response_id, fetched_at, CAST(i AS INT) AS pos, json_extract(body, '$.results[' || i || ']') AS r
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM parsed WHERE valid)
),
flat AS (
  SELECT response_id, fetched_at, pos,
    json_extract_string(r, '$.id') AS record_id,
    json_extract_string(r, '$.last_edited_time') AS last_edited,
    CASE WHEN json_type(r, '$.properties.person_or_business.title') IS NULL THEN ''
         WHEN json_type(r, '$.properties.person_or_business.title') = 'NULL' THEN NULL
         WHEN json_array_length(r, '$.properties.person_or_business.title') = 0 THEN NULL
         WHEN json_type(r, '$.properties.person_or_business.title[0].plain_text') IS NULL THEN ''
         ELSE json_extract_string(r, '$.properties.person_or_business.title[0].plain_text') END
      AS name,
    CASE WHEN json_type(r, '$.properties.date.date') IS NULL THEN ''
         WHEN json_type(r, '$.properties.date.date') = 'NULL' THEN NULL
         WHEN json_type(r, '$.properties.date.date.start') IS NULL THEN ''
         ELSE json_extract_string(r, '$.properties.date.date.start') END AS date,
    CASE WHEN json_type(r, '$.properties.category.select') IS NULL THEN ''
         WHEN json_type(r, '$.properties.category.select') = 'NULL' THEN NULL
         WHEN json_type(r, '$.properties.category.select.name') IS NULL THEN ''
         ELSE json_extract_string(r, '$.properties.category.select.name') END AS category,
    CASE WHEN coalesce(json_type(r, '$.properties.debit.number'), 'NULL') = 'NULL' THEN NULL
         ELSE CAST(json_extract(r, '$.properties.debit.number') AS VARCHAR) END AS debit,
    CASE WHEN coalesce(json_type(r, '$.properties.credit.number'), 'NULL') = 'NULL' THEN NULL
         ELSE CAST(json_extract(r, '$.properties.credit.number') AS VARCHAR) END AS credit
  FROM recs
),
cash_viol AS (
  SELECT response_id, pos, 'name' AS "column", 'null' AS rule, NULL::VARCHAR AS value
    FROM flat WHERE name IS NULL
  UNION ALL SELECT response_id, pos, 'date', 'null', NULL FROM flat WHERE date IS NULL
  UNION ALL SELECT response_id, pos, 'date', 'format', date FROM flat
    WHERE date IS NOT NULL AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?')
      AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL)
  UNION ALL SELECT response_id, pos, 'category', 'null', NULL FROM flat WHERE category IS NULL
  UNION ALL SELECT response_id, pos, 'category', 'category', lower(category) FROM flat
    WHERE category IS NOT NULL AND lower(category) NOT IN (SELECT category FROM categories)
  UNION ALL SELECT response_id, pos, 'debit', 'scale', debit FROM flat
    WHERE regexp_full_match(debit, '[+-]?[0-9]*[.][0-9]{3,}')
  UNION ALL SELECT response_id, pos, 'credit', 'scale', credit FROM flat
    WHERE regexp_full_match(credit, '[+-]?[0-9]*[.][0-9]{3,}')
),
cash AS (
  SELECT response_id, pos, record_id, fetched_at, date, CAST(-1 AS BIGINT) AS card_number,
         lower(name) AS business_or_person_original, lower(category) AS category_original,
         TRY_CAST(debit AS DECIMAL(18,2)) AS debit, TRY_CAST(credit AS DECIMAL(18,2)) AS credit,
         lower(name) AS business_or_person, lower(category) AS category,
         CAST(1 AS BIGINT) AS sequence
  FROM flat f WHERE NOT EXISTS (
    SELECT 1 FROM cash_viol v WHERE v.response_id = f.response_id AND v.pos = f.pos)
)"""

CASH_RESPONSE_PARSE_SQL = _with(_CASH_CTES) + """
SELECT response_id, fetched_at, valid,
       CASE WHEN valid THEN CAST(json_array_length(body, '$.results') AS INT) END AS n_records,
       CASE WHEN valid THEN CAST(json_extract(body, '$.has_more') AS BOOLEAN) END AS has_more
FROM parsed"""

CASH_FLATTEN_SQL = _with(_CASH_CTES) + """
SELECT response_id, pos, record_id, last_edited, name, date, category, debit, credit FROM flat"""

CASH_VIOLATIONS_SQL = _with(_CASH_CTES) + 'SELECT response_id, pos, "column", rule, value FROM cash_viol'

CLEAN_CASH_SQL = _with(_CASH_CTES) + f"""
SELECT response_id, pos, record_id, {_LEDGER_COLS} FROM cash"""

_CASH_LEDGER = f"""
SELECT {_LEDGER_COLS} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY date, business_or_person_original, debit, sequence
      ORDER BY pr, fetched_at DESC, response_id DESC, pos) AS rn
  FROM (SELECT {_LEDGER_COLS}, 0 AS pr, fetched_at, response_id, pos FROM cash
        UNION ALL
        SELECT *, 1, NULL, NULL, NULL FROM ({_STORED}))) WHERE rn = 1"""

CASH_RECORD_INGEST_SQL = _with(_CASH_CTES) + _CASH_LEDGER

CASH_RECORD_SYNC_SQL = _with(_CASH_CTES, f"""
ledger AS ({_CASH_LEDGER}),
versions AS (
  SELECT c.*, row_number() OVER (
      PARTITION BY coalesce(c.record_id, c.response_id || ' ' || c.pos)
      ORDER BY f.last_edited DESC NULLS LAST, c.fetched_at DESC, c.response_id DESC, c.pos DESC) AS version
  FROM cash c JOIN flat f ON c.response_id = f.response_id AND c.pos = f.pos
),
today AS (
  SELECT * FROM versions WHERE version = 1
  QUALIFY row_number() OVER (PARTITION BY date, business_or_person_original, debit, sequence
                             ORDER BY fetched_at DESC, response_id DESC, pos) = 1
),
old AS (SELECT DISTINCT date, business_or_person_original, debit, sequence FROM versions WHERE version > 1)""") + """
SELECT l.date, l.business_or_person_original, l.debit, l.sequence,
       CASE WHEN t.date IS NULL THEN l.card_number ELSE t.card_number END AS card_number,
       CASE WHEN t.date IS NULL THEN l.category_original ELSE t.category_original END AS category_original,
       CASE WHEN t.date IS NULL THEN l.credit ELSE t.credit END AS credit,
       CASE WHEN t.date IS NULL THEN l.business_or_person ELSE t.business_or_person END AS business_or_person,
       CASE WHEN t.date IS NULL THEN l.category ELSE t.category END AS category,
       CASE WHEN t.date IS NULL AND o.date IS NOT NULL THEN 'removed'
            WHEN t.date IS NOT NULL AND (l.card_number, l.category_original, l.credit, l.business_or_person, l.category)
              IS DISTINCT FROM (t.card_number, t.category_original, t.credit, t.business_or_person, t.category)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM ledger l
LEFT JOIN today t ON l.date = t.date AND l.business_or_person_original = t.business_or_person_original
  AND l.debit IS NOT DISTINCT FROM t.debit AND l.sequence = t.sequence
LEFT JOIN old o ON l.date = o.date AND l.business_or_person_original = o.business_or_person_original
  AND l.debit IS NOT DISTINCT FROM o.debit AND l.sequence = o.sequence"""

CONSOLIDATED_LEDGER_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _BATCH_CTE, _CASH_CTES) + f"""
SELECT {_LEDGER_COLS} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY date, business_or_person_original, debit, sequence
      ORDER BY pr, f, k, fetched_at DESC, response_id DESC, pos DESC) AS rn
  FROM (SELECT {_LEDGER_COLS}, 0 AS pr, source_file AS f, line_no AS k,
               NULL::TIMESTAMPTZ AS fetched_at, NULL::BIGINT AS response_id, NULL::INT AS pos
        FROM batch
        UNION ALL
        SELECT {_LEDGER_COLS}, 1, NULL, NULL, fetched_at, response_id, pos FROM cash
        UNION ALL
        SELECT *, 2, NULL, NULL, NULL, NULL, NULL FROM ({_STORED}))) WHERE rn = 1"""

CASH_RECORD_LATEST_VERSION_SQL = _with(_CASH_CTES) + """
SELECT record_id, last_edited, name, date, category, debit, credit, n_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id
           ORDER BY last_edited DESC, fetched_at DESC, response_id DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY record_id) AS n_seen
  FROM flat) WHERE rn = 1"""

# ---------------------------------------------------------------- reports

SPEND_BY_PERIOD_SQL = """
SELECT TRY_CAST(substr(date, 1, 4) AS INT) AS year, TRY_CAST(substr(date, 6, 2) AS INT) AS month_no,
       CAST(sum(debit) AS DECIMAL(28,2)) AS spend, count(debit) AS n_debits
FROM ledger_history WHERE debit IS NOT NULL
GROUP BY ROLLUP (1, 2)"""

SPEND_BY_CATEGORY_MONTH_SQL = """
SELECT substr(date, 1, 7) AS month, category, CAST(sum(debit) AS DECIMAL(28,2)) AS spend,
       count(debit) AS n_debits
FROM ledger_history WHERE debit IS NOT NULL GROUP BY 1, 2"""

SPEND_YEAR_OVER_YEAR_SQL = """
WITH y AS (SELECT category, TRY_CAST(substr(date, 1, 4) AS INT) AS year,
                  CAST(sum(debit) AS DECIMAL(28,2)) AS spend
           FROM ledger_history WHERE debit IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.spend, b.spend AS prev_spend,
       CASE WHEN b.spend IS NOT NULL AND b.spend <> 0
            THEN CAST((a.spend - b.spend) AS DOUBLE) / CAST(b.spend AS DOUBLE) END AS change
FROM y a LEFT JOIN y b ON a.category = b.category AND b.year = a.year - 1"""

MONTHLY_SPEND_PER_CARD_SQL = """
SELECT card_number, substr(date, 1, 7) AS month, CAST(sum(debit) AS DECIMAL(28,2)) AS spend,
       count(debit) AS n_debits
FROM ledger_history WHERE debit IS NOT NULL GROUP BY 1, 2"""

TOP_MERCHANTS_PER_YEAR_SQL = """
SELECT year, rank, merchant, spend, n_debits FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY spend DESC, merchant) AS INT) AS rank
  FROM (SELECT TRY_CAST(substr(date, 1, 4) AS INT) AS year,
               coalesce(business_or_person, '') AS merchant,
               CAST(sum(debit) AS DECIMAL(28,2)) AS spend, count(debit) AS n_debits
        FROM ledger_history WHERE debit IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"""

CATEGORY_SHARE_OF_MONTH_SQL = """
WITH m AS (SELECT substr(date, 1, 7) AS month, category, CAST(sum(debit) AS DECIMAL(28,2)) AS spend
           FROM ledger_history WHERE debit IS NOT NULL GROUP BY 1, 2)
SELECT month, category, spend,
       CASE WHEN sum(spend) OVER (PARTITION BY month) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY month) AS DOUBLE) END
         AS share
FROM m"""

CUMULATIVE_SPEND_BY_YEAR_SQL = """
WITH d AS (SELECT substr(date, 1, 10) AS day, CAST(sum(debit) AS DECIMAL(28,2)) AS spend
           FROM ledger_history WHERE debit IS NOT NULL GROUP BY 1)
SELECT day, spend,
       CAST(sum(spend) OVER (PARTITION BY substr(day, 1, 4) ORDER BY day) AS DECIMAL(28,2))
         AS cumulative
FROM d"""

NET_SPEND_BY_MONTH_SQL = """
SELECT month, debits, credits, CAST(debits - credits AS DECIMAL(28,2)) AS net FROM (
  SELECT substr(date, 1, 7) AS month,
         CAST(coalesce(sum(debit), 0) AS DECIMAL(28,2)) AS debits,
         CAST(coalesce(sum(credit), 0) AS DECIMAL(28,2)) AS credits
  FROM ledger_history GROUP BY 1)"""

_POSITIONS = """
WITH p AS (SELECT category, debit,
                  row_number() OVER (PARTITION BY category ORDER BY debit) AS i,
                  count(*) OVER (PARTITION BY category) AS n
           FROM ledger_history WHERE debit IS NOT NULL)"""

SPEND_QUANTILES_BY_CATEGORY_SQL = _POSITIONS + """
SELECT category, n,
       max(CASE WHEN i = ceil(0.5 * n) THEN debit END) AS p50,
       max(CASE WHEN i = ceil(0.9 * n) THEN debit END) AS p90,
       max(CASE WHEN i = ceil(0.99 * n) THEN debit END) AS p99
FROM p GROUP BY category, n"""

UNUSUAL_CHARGES_SQL = _POSITIONS + """
, med AS (SELECT category, max(CASE WHEN i = ceil(0.5 * n) THEN debit END) AS median
          FROM p GROUP BY category)
SELECT h.date, h.business_or_person_original, h.debit, h.sequence, h.category, m.median,
       CAST(h.debit AS DOUBLE) / CAST(m.median AS DOUBLE) AS ratio
FROM ledger_history h JOIN med m ON h.category = m.category
WHERE h.debit IS NOT NULL AND m.median > 0 AND h.debit > 5 * m.median"""

_DAYS = f"""
WITH d AS (SELECT CAST(substr(date, 1, 10) AS DATE) AS day, debit FROM ledger_history
           WHERE {_iso('substr(date, 1, 10)')}),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM d)"""

DAILY_SPEND_CALENDAR_SQL = _DAYS + """
SELECT c.day, CAST(coalesce(sum(d.debit), 0) AS DECIMAL(28,2)) AS spend, count(d.debit) AS n_debits
FROM cal c LEFT JOIN d ON c.day = d.day GROUP BY c.day"""

ROLLING_30_DAY_SPEND_SQL = _DAYS + """
SELECT c.day, CAST(coalesce(sum(d.debit), 0) AS DECIMAL(28,2)) AS spend_30d
FROM cal c LEFT JOIN d ON d.day BETWEEN c.day - INTERVAL 29 DAY AND c.day
GROUP BY c.day"""

WEEKDAY_SPEND_PROFILE_SQL = f"""
SELECT category, CAST(isodow(CAST(substr(date, 1, 10) AS DATE)) AS INT) AS weekday,
       CAST(sum(debit) AS DECIMAL(28,2)) AS spend, count(debit) AS n_debits,
       CAST(sum(debit) AS DOUBLE) / count(debit) AS avg_debit
FROM ledger_history WHERE debit IS NOT NULL AND {_iso('substr(date, 1, 10)')}
GROUP BY 1, 2"""

NEW_MERCHANTS_BY_MONTH_SQL = """
SELECT month, count(*) AS n_new FROM (
  SELECT coalesce(business_or_person, '') AS m, min(substr(date, 1, 7)) AS month
  FROM ledger_history GROUP BY 1) GROUP BY month"""

PERSON_CASH_BALANCES_SQL = """
SELECT business_or_person, paid, received, CAST(received - paid AS DECIMAL(28,2)) AS net, n_rows
FROM (SELECT coalesce(business_or_person, '') AS business_or_person,
             CAST(coalesce(sum(debit), 0) AS DECIMAL(28,2)) AS paid,
             CAST(coalesce(sum(credit), 0) AS DECIMAL(28,2)) AS received, count(*) AS n_rows
      FROM ledger_history WHERE card_number = -1 GROUP BY 1)"""

CARD_ACTIVITY_SUMMARY_SQL = """
SELECT card_number, min(substr(date, 1, 10)) AS first_day, max(substr(date, 1, 10)) AS last_day,
       count(*) AS n_rows, CAST(sum(debit) AS DECIMAL(28,2)) AS spend,
       count(DISTINCT coalesce(business_or_person, '')) AS n_merchants
FROM ledger_history WHERE card_number <> -1 GROUP BY card_number"""

BANK_VS_LEDGER_CATEGORY_SQL = """
SELECT category_original, category, count(*) AS n_rows, CAST(sum(debit) AS DECIMAL(28,2)) AS spend
FROM ledger_history WHERE card_number <> -1 GROUP BY 1, 2"""

RECURRING_CHARGES_SQL = """
WITH m AS (
  SELECT DISTINCT card_number, coalesce(business_or_person, '') AS business_or_person, debit,
         CAST(substr(date, 1, 4) AS INT) * 12 + CAST(substr(date, 6, 2) AS INT) - 1 AS mi
  FROM ledger_history
  WHERE card_number <> -1 AND debit IS NOT NULL
    AND regexp_matches(date, '^[0-9]{4}-(0[1-9]|1[0-2])')),
runs AS (
  SELECT card_number, business_or_person, debit, count(*) AS len, min(mi) AS lo, max(mi) AS hi
  FROM (SELECT *, mi - row_number() OVER (PARTITION BY card_number, business_or_person, debit
                                          ORDER BY mi) AS island FROM m)
  GROUP BY card_number, business_or_person, debit, island),
best AS (
  SELECT *, row_number() OVER (PARTITION BY card_number, business_or_person, debit
                               ORDER BY len DESC, lo) AS rn FROM runs)
SELECT card_number, business_or_person, debit,
       printf('%04d-%02d', lo // 12, lo % 12 + 1) AS first_month,
       printf('%04d-%02d', hi // 12, hi % 12 + 1) AS last_month,
       CAST(len AS INT) AS run_months
FROM best WHERE rn = 1 AND len >= 3"""

LABEL_COVERAGE_BY_MONTH_SQL = _with(_STATEMENT_CTES, _LABEL_CTES) + """
SELECT month, n_rows, n_override, n_map, n_classifier, n_pending,
       1 - CAST(n_pending AS DOUBLE) / n_rows AS share_labelled FROM (
  SELECT substr(c.date, 1, 7) AS month, count(*) AS n_rows,
         count(*) FILTER (WHERE r.source = 'override') AS n_override,
         count(*) FILTER (WHERE r.source = 'map') AS n_map,
         count(*) FILTER (WHERE r.source = 'classifier') AS n_classifier,
         count(*) FILTER (WHERE r.source IS NULL) AS n_pending
  FROM clean c LEFT JOIN resolved r ON c.business_or_person = r.bp GROUP BY 1)"""


PENDING_ROW_RELEASE_SQL = _with(_STATEMENT_CTES, _LABEL_CTES).rstrip() + f"""
, typed AS (
  SELECT o.business_or_person AS bp, c.category, o.entered_at, o.override_id
  FROM label_overrides o JOIN cats c ON {_norm('o.category')} = c.category
),
waiting AS (
  SELECT s.source_file, s.line_no, s.business_or_person, f.received_at,
         CASE WHEN m.bp IS NOT NULL THEN f.received_at
              ELSE greatest(f.received_at, least(t.entered_at, a.answered_at)) END AS moment,
         m.category AS map_category, a.category AS answer_category,
         m.bp IS NULL AND t.bp IS NULL AND a.bp IS NULL AS never
  FROM clean s JOIN statement_files f ON s.source_file = f.file_name
  LEFT JOIN map_label m ON s.business_or_person = m.bp
  LEFT JOIN (SELECT bp, min(entered_at) AS entered_at FROM typed GROUP BY bp) t ON s.business_or_person = t.bp
  LEFT JOIN answer_label a ON s.business_or_person = a.bp
),
moments AS (
  SELECT w.business_or_person AS bp, w.moment, arg_max(t.category, (t.entered_at, t.override_id)) AS category
  FROM (SELECT DISTINCT business_or_person, moment FROM waiting WHERE NOT never) w
  JOIN typed t ON t.bp = w.business_or_person AND t.entered_at <= w.moment GROUP BY ALL
)
SELECT w.source_file, w.line_no, w.business_or_person, w.received_at,
       CASE WHEN NOT never THEN w.moment END AS released_at,
       coalesce(o.category, w.map_category, CASE WHEN NOT never THEN w.answer_category END) AS category,
       CASE WHEN o.category IS NOT NULL THEN 'override' WHEN w.map_category IS NOT NULL THEN 'map'
            WHEN w.answer_category IS NOT NULL THEN 'classifier' END AS source
FROM waiting w LEFT JOIN moments o ON o.bp = w.business_or_person AND o.moment = w.moment"""

STATEMENT_LINE_TRACE_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _BATCH_CTE) + """
, claims AS (
  SELECT b.date, b.business_or_person_original, b.debit, b.sequence, r.line_id,
         first_value(r.line_id) OVER (PARTITION BY b.date, b.business_or_person_original, b.debit, b.sequence
                                      ORDER BY b.source_file, b.line_no) AS winner
  FROM batch b JOIN statement_rows r ON b.source_file = r.source_file AND b.line_no = r.line_no
),
replaced AS (
  SELECT DISTINCT c.line_id FROM claims c JOIN ledger_history h
    ON c.date = h.date AND c.business_or_person_original = h.business_or_person_original
   AND c.debit IS NOT DISTINCT FROM h.debit AND c.sequence = h.sequence
)
SELECT r.line_id, r.source_file, r.line_no, c.winner AS ledger_line_id,
       CASE WHEN r.source_file NOT IN (SELECT file_name FROM discovered) THEN 'ignored'
            WHEN r.source_file IN (SELECT source_file FROM viol) THEN 'rejected'
            WHEN r.debit IS NULL THEN 'no debit' WHEN c.line_id IS NULL THEN 'pending'
            WHEN c.winner <> r.line_id THEN 'duplicate'
            WHEN r.line_id IN (SELECT line_id FROM replaced) THEN 'replaced' ELSE 'added' END AS fate
FROM statement_rows r LEFT JOIN claims c ON r.line_id = c.line_id"""

LEDGER_RESTORE_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _BATCH_CTE) + f"""
SELECT {_LEDGER_COLS}, import_date FROM (
  SELECT b.*, strftime(f.received_at, '%Y-%m-%d') AS import_date,
         row_number() OVER (PARTITION BY date, business_or_person_original, debit, sequence
                            ORDER BY strftime(f.received_at, '%Y-%m-%d') DESC, source_file, line_no) AS rn
  FROM batch b JOIN statement_files f ON b.source_file = f.file_name) WHERE rn = 1"""

LEDGER_MONTH_REWRITE_SQL = _with(_STATEMENT_CTES, _LABEL_CTES, _BATCH_CTE) + """
, first_seen AS (
  SELECT date, business_or_person_original, debit, sequence, min(year) AS year FROM (
    SELECT date, business_or_person_original, debit, sequence, 0 AS year FROM ledger_history
    UNION ALL
    SELECT date, business_or_person_original, debit, sequence, year(f.received_at)
    FROM batch b JOIN statement_files f ON b.source_file = f.file_name) GROUP BY ALL
),
part_keys AS (
  SELECT DISTINCT year(f.received_at) AS import_year, date, business_or_person_original, debit, sequence
  FROM batch b JOIN statement_files f ON b.source_file = f.file_name
),
changes AS (
  SELECT p.import_year, substr(p.date, 1, 7) AS month,
         count(*) FILTER (s.year = p.import_year) AS n_added,
         count(*) FILTER (s.year < p.import_year) AS n_replaced
  FROM part_keys p JOIN first_seen s ON p.date = s.date
   AND p.business_or_person_original = s.business_or_person_original
   AND p.debit IS NOT DISTINCT FROM s.debit AND p.sequence = s.sequence
  GROUP BY ALL
),
sizes AS (
  SELECT y.import_year, substr(s.date, 1, 7) AS month, count(*) AS n_rows
  FROM (SELECT DISTINCT import_year FROM part_keys) y JOIN first_seen s ON s.year <= y.import_year
  GROUP BY ALL
)
SELECT z.import_year, z.month, c.month IS NOT NULL AS rewritten,
       CASE WHEN c.month IS NULL THEN true END AS identical,
       coalesce(c.n_added, 0) AS n_added, coalesce(c.n_replaced, 0) AS n_replaced, z.n_rows
FROM sizes z LEFT JOIN changes c ON c.import_year = z.import_year AND c.month = z.month"""


def all_reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
