"""DuckDB SQL equivalents of the `collection` queries, excluding message text."""

from farelens.plans.alerts_sql import (
    CHECKS,
    DROPS,
    FEATURES,
    HISTORIES,
    OPENING_BASELINES,
)
from farelens.plans.shared_sql import (
    CHECK,
    DECIMAL,
    SERIES,
    TODAY,
    strip_whitespace_sql,
)

_TOKEN = r"""(?s)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<(?:[^>"]|"[^"]*")*>|[^<]+"""
_DECODED = "replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&nbsp;', chr(160)), '&amp;', '&')"

# `searches` holds the deduplicated searches, `texts` the element text by role, and `page_rows` the resulting log rows.
PAGE_ROWS = rf"""searches AS (
    SELECT *, error IS NULL AND price_selector IS NOT NULL AS worked
    FROM (SELECT DISTINCT * FROM search_pages) LEFT JOIN site_rules USING (site)
), tokens AS (
    SELECT search_seq, role, parts, unnest(page) AS token, generate_subscripts(page, 1) AS n
    FROM (SELECT search_seq, regexp_extract_all(html, '{_TOKEN}') AS page, unnest(['price', 'airline']) AS role,
                 string_split(unnest([price_selector, airline_selector]), '.') AS parts
          FROM searches WHERE worked)
), own_tags AS (
    SELECT *, NOT starts_with(token, '</') AS opens,
           sum(if(starts_with(token, '</'), -1, 1)) OVER (PARTITION BY search_seq, role ORDER BY n) AS depth
    FROM tokens WHERE regexp_extract(token, '^</?([^\s/>]+)', 1) = parts[1]
), elements AS (
    SELECT search_seq, role, n AS first_n,
           lead(n) OVER (PARTITION BY search_seq, role, depth - opens::INT ORDER BY n) AS last_n
    FROM own_tags
    QUALIFY opens AND list_has_all(string_split_regex(regexp_extract(token, '\sclass="([^"]*)"', 1), '\s+'), parts[2:])
), texts AS (
    SELECT search_seq, role, (row_number() OVER (PARTITION BY search_seq, role ORDER BY first_n))::INT AS position,
           count(*) OVER (PARTITION BY search_seq, role) AS found, {strip_whitespace_sql(_DECODED)} AS text
    FROM (SELECT search_seq, role, first_n, string_agg(if(starts_with(token, '<'), '', token), '' ORDER BY n) AS raw
          FROM (SELECT *, unnest(range(first_n, last_n)) AS n FROM elements) JOIN tokens USING (search_seq, role, n)
          GROUP BY ALL)
), raw_offers AS (
    SELECT search_seq, position, timestamp_utc, same_day, {SERIES}, a.text AS airline, p.text AS price_text, currency,
           CASE WHEN p.found != a.found
                THEN format('mismatch: {{}} prices vs {{}} airline names -- check manually', p.found, a.found)
           END AS notes
    FROM texts p JOIN texts a USING (search_seq, position) JOIN searches USING (search_seq)
    WHERE p.role = 'price' AND a.role = 'airline'
), page_rows AS (
    SELECT * EXCLUDE (price_text, digits) REPLACE (nullif(airline, '') AS airline), TRY_CAST(digits AS DOUBLE) AS price
    FROM (SELECT *, {strip_whitespace_sql("translate(price_text, '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩,', '01234567890123456789')")} AS digits
          FROM raw_offers)
    WHERE regexp_full_match(digits, '{DECIMAL}') AND isfinite(price)
    UNION ALL BY NAME
    SELECT search_seq, 0 AS position, timestamp_utc, same_day, {SERIES}, 'no_results' AS notes
    FROM searches ANTI JOIN raw_offers USING (search_seq) WHERE worked
)"""

_MESSAGES = f"""{PAGE_ROWS}, offers AS (
    SELECT * FROM price_log WHERE isfinite(price)
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(row_seq), 0) FROM price_log) + row_number() OVER (ORDER BY search_seq, position)
              AS row_seq
    FROM page_rows WHERE price IS NOT NULL
), {CHECKS}, {OPENING_BASELINES},
tested AS (SELECT *, 0 AS trial, if(same_day, 0.98, 0.95)::DOUBLE AS factor FROM offers WHERE search_seq IS NOT NULL),
{DROPS}, {HISTORIES}, {FEATURES}, candidates AS (
    SELECT f.*, t.row_seq, t.airline, t.currency FROM features f JOIN tested t ON t.row_seq = f.first_offer
    WHERE flat OR tick_up OR urgency
), messages AS (
    SELECT 1 AS turn, 'drop' AS kind, row_seq, {CHECK}, airline, price, currency, baseline AS low FROM drops
    UNION ALL BY NAME
    SELECT 2 AS turn, 'buy' AS kind, row_seq, {CHECK}, airline, price, currency, low
    FROM candidates LEFT JOIN sent_signals USING ({SERIES})
    QUALIFY price IS DISTINCT FROM
        coalesce(lag(price) OVER (PARTITION BY {SERIES} ORDER BY timestamp_utc), last_sent_price)
    UNION ALL BY NAME
    SELECT 3 AS turn, 'health' AS kind, timestamp_utc, count(*) AS failures
    FROM searches ANTI JOIN tested USING (timestamp_utc) WHERE NOT worked GROUP BY ALL
)"""

# The planned dates all fall in the last month of Jalali (Persian) year 1403 or the first month of 1404.
PLAN_SEARCHES = f"""
WITH days AS (
    SELECT false AS same_day, {TODAY} + unnest(range(31))::INT AS flight_date UNION ALL SELECT true, {TODAY}
)
SELECT same_day, row_number() OVER (PARTITION BY same_day ORDER BY priority, flight_date, site_order) AS position,
       priority, {SERIES},
       if(flight_date < DATE '2025-03-21', printf('1403-12-%02d', flight_date - DATE '2025-02-18'),
                                           printf('1404-01-%02d', flight_date - DATE '2025-03-20')) AS jalali_date,
       replace(replace(replace(url_template, '{{origin}}', lower(origin)), '{{destination}}', lower(destination)),
               '{{date}}', jalali_date) AS url
FROM days, watched_routes, site_rules
"""

PAGE_OFFERS = f"""
WITH {PAGE_ROWS} SELECT search_seq, position, site, airline, price_text, currency, notes FROM raw_offers
"""

INGEST_PAGES = f"""
WITH {PAGE_ROWS} SELECT search_seq, position, timestamp_utc, {SERIES}, airline, price, currency, notes FROM page_rows
"""

COLLECT_AND_ALERT = f"""
WITH RECURSIVE {_MESSAGES}
SELECT timestamp_utc, row_number() OVER (PARTITION BY timestamp_utc ORDER BY turn, row_seq) AS position, kind,
       {SERIES}, airline, price, currency, low, failures
FROM messages
"""

COLLECT_RESTART = f"""
WITH RECURSIVE {_MESSAGES}
SELECT timestamp_utc, count(position) AS logged_rows, count(price) AS offers, count(*) FILTER (kind = 'drop') AS drops,
       count(*) FILTER (kind = 'buy') AS buys, count(*) FILTER (kind = 'health') AS warnings
FROM (SELECT timestamp_utc FROM searches
      UNION ALL BY NAME SELECT timestamp_utc, position, price FROM page_rows
      UNION ALL BY NAME SELECT timestamp_utc, kind FROM messages)
GROUP BY ALL
"""

SIGNAL_STATE_UPSERT = f"""
WITH RECURSIVE {_MESSAGES}, buys AS (
    SELECT {SERIES}, arg_max(price, timestamp_utc) AS price, count(*) AS n FROM messages WHERE kind = 'buy' GROUP BY ALL
)
SELECT {SERIES}, coalesce(price, s.last_sent_price) AS last_sent_price, s.last_sent_price AS previous_price,
       coalesce(n, 0) AS fired
FROM sent_signals s FULL JOIN buys USING ({SERIES})
"""

BEST_PRICE_UPSERT = f"""
WITH {PAGE_ROWS}
SELECT {SERIES}, min(price) AS best_price, first(timestamp_utc ORDER BY price, timestamp_utc) AS first_seen,
       min(price) FILTER (search_seq IS NULL) AS previous_best,
       CASE WHEN previous_best IS NULL THEN 'inserted' WHEN best_price < previous_best THEN 'lowered' ELSE 'kept' END
       AS outcome
FROM (FROM price_log UNION ALL BY NAME FROM page_rows) WHERE isfinite(price) GROUP BY {SERIES}
"""
