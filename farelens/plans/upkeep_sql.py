"""DuckDB SQL equivalents of the `upkeep` queries."""

from farelens.plans.shared_sql import CHECK, DECIMAL, SERIES, TODAY
from farelens.schemas import LOGGED_COLUMNS

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'


def _parse_iso_date_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


CSV_RECORDS = rf"""texts AS (
    SELECT file_id, regexp_replace(unnest(found), '\r$', '') AS text, generate_subscripts(found, 1) AS n
    FROM (SELECT file_id, regexp_extract_all(ltrim(content, chr(65279)), '(?:{_QUOTED_FIELD_PATTERN}|[^\n])+') AS found
          FROM log_files)
), fields AS (
    SELECT *, [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(',' || text, ',({_QUOTED_FIELD_PATTERN}|[^,]*)', 1)] AS f
    FROM texts WHERE text NOT IN ('', '{",".join(LOGGED_COLUMNS)}')
), typed AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY n) AS record_no,
           CASE WHEN regexp_matches(f[1], '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d')
                THEN TRY_CAST(f[1] || if(regexp_matches(f[1], ':.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
           END AS timestamp_utc,
           f[2] AS site, f[3] AS origin, f[4] AS destination, {_parse_iso_date_sql("f[5]")} AS flight_date, f[6] AS airline,
           CASE WHEN regexp_full_match(f[7], '{DECIMAL}') AND isfinite(TRY_CAST(f[7] AS DOUBLE))
                THEN TRY_CAST(f[7] AS DOUBLE) END AS price,
           f[8] AS currency, f[9] AS notes,
           CASE WHEN len(f) != 9 THEN 'bad_shape' WHEN timestamp_utc IS NULL THEN 'bad_time'
                WHEN site || origin || destination || flight_date IS NULL THEN 'bad_key' ELSE 'ok' END AS status
    FROM fields
), valid AS (SELECT * EXCLUDE (status) FROM typed WHERE status = 'ok')"""

CSV_LOG_IMPORT = f"""
WITH {CSV_RECORDS}
SELECT * FROM (SELECT file_id, record_no, status FROM typed) LEFT JOIN valid USING (file_id, record_no)
"""

_IMPORTED_CTE = f"""taken AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY {CHECK}, file_id) AS n FROM valid)
    ANTI JOIN price_log USING ({CHECK})
    QUALIFY rank() OVER (PARTITION BY {CHECK} ORDER BY n DESC, file_id) = 1
)"""

CSV_LOG_MERGE = f"""
WITH {CSV_RECORDS}, {_IMPORTED_CTE}
SELECT {SERIES}, count(*) AS log_rows, count(DISTINCT timestamp_utc) AS checks, count(file_id) AS added_rows,
       count(DISTINCT timestamp_utc) FILTER (file_id IS NOT NULL) AS added_checks,
       min(price) FILTER (isfinite(price)) AS min_price
FROM (FROM price_log UNION ALL BY NAME FROM taken) GROUP BY ALL
"""

CSV_LOG_RESTORE = f"""
WITH {CSV_RECORDS}, {_IMPORTED_CTE}, rebuilt AS (
    SELECT *, 'restored' AS outcome FROM price_log UNION ALL BY NAME SELECT *, 'merged' AS outcome FROM taken
)
SELECT outcome, count(site) AS records, count(DISTINCT ({CHECK})) FILTER (site IS NOT NULL) AS checks,
       count(*) FILTER (isfinite(price)) AS offers, count(DISTINCT nullif(airline, '')) AS airlines,
       min(price) FILTER (isfinite(price)) AS min_price, max(price) FILTER (isfinite(price)) AS max_price,
       max(row_seq) AS last_row_seq
FROM (SELECT unnest(['restored', 'merged']) AS outcome) LEFT JOIN rebuilt USING (outcome) GROUP BY ALL
UNION ALL BY NAME
SELECT 'duplicate' AS outcome, (SELECT count(*) FROM valid) - (SELECT count(*) FROM taken) AS records
UNION ALL BY NAME
SELECT status AS outcome, count(file_id) AS records
FROM (SELECT unnest(['bad_shape', 'bad_time', 'bad_key']) AS status) LEFT JOIN typed USING (status) GROUP BY ALL
"""

CSV_LOG_EXPORT = """
SELECT row_seq, timestamp_utc, nullif(site, '') AS site, nullif(origin, '') AS origin,
       nullif(destination, '') AS destination, flight_date, nullif(airline, '') AS airline,
       if(isfinite(price), price, NULL) AS price, nullif(currency, '') AS currency, nullif(notes, '') AS notes
FROM price_log
"""

SIGNAL_STATE_IMPORT = f"""
WITH objects AS (SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS body FROM state_files),
entries AS (
    SELECT file_id, saved_at, string_split(e.key, '|') AS pieces, e.type, e.value
    FROM objects, json_each(body) e WHERE json_type(body) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_id, e.key ORDER BY e.id DESC) = 1
), winners AS (
    SELECT pieces[1] AS site, pieces[2] AS origin, pieces[3] AS destination, {_parse_iso_date_sql("pieces[4]")} AS flight_date,
           TRY_CAST(value AS DOUBLE) AS price, file_id
    FROM entries
    WHERE type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND len(pieces) = 4 AND NOT list_contains(pieces, '') AND flight_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pieces ORDER BY saved_at DESC, file_id DESC) = 1
)
SELECT {SERIES}, coalesce(price, last_sent_price) AS last_sent_price, file_id
FROM sent_signals FULL JOIN winners USING ({SERIES})
"""

LOG_COMPACTION = f"""
SELECT flight_date, if(flight_date < {TODAY}, 'archive', 'live') AS store, count(*) AS log_rows,
       count(*) FILTER (isfinite(price)) AS offers, count(DISTINCT (site, origin, destination)) AS series_count,
       min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM price_log GROUP BY ALL
"""
