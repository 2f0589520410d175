"""DuckDB SQL equivalents of the `monitoring` queries."""

from farelens.plans.shared_sql import ALL_CHECKS, CHECK, NOW, SERIES, TODAY, utc_day

RUN_HEALTH = """
WITH logged AS (
    SELECT timestamp_utc, count(*) AS n, count(*) FILTER (isfinite(price)) AS priced,
           count(*) FILTER (notes = 'no_results') AS empty
    FROM price_log GROUP BY ALL
), failed AS (SELECT timestamp_utc, count(*) AS errors FROM search_errors GROUP BY ALL)
SELECT timestamp_utc, coalesce(n, 0) AS logged_rows, coalesce(priced, 0) AS offers, coalesce(empty, 0) AS no_results,
       coalesce(errors, 0) AS failures, offers = 0 AND failures > 0 AS warn
FROM logged FULL JOIN failed USING (timestamp_utc)
"""

ERROR_SAMPLE = """
SELECT timestamp_utc, (row_number() OVER (PARTITION BY timestamp_utc ORDER BY search_seq))::INT AS position, search_seq,
       count(*) OVER (PARTITION BY timestamp_utc) AS failures,
       site || ' ' || origin || '-' || destination || ' ' || flight_date || ': ' || error AS line
FROM search_errors QUALIFY position <= 5
"""

BLOCKED_STREAKS = """
WITH runs AS (
    SELECT site, timestamp_utc, sum(failed)::BIGINT AS failures, count(*) FILTER (isfinite(price)) > 0 AS priced
    FROM (SELECT site, timestamp_utc, price, 0 AS failed FROM price_log
          UNION ALL SELECT site, timestamp_utc, NULL, 1 FROM search_errors)
    GROUP BY ALL
), numbered AS (
    SELECT *, sum((priced OR failures = 0)::INT) OVER (PARTITION BY site ORDER BY timestamp_utc) AS streak FROM runs
), streaks AS (
    SELECT site, min(timestamp_utc) AS started_at, max(timestamp_utc) AS ended_at, count(*) AS runs,
           sum(failures)::BIGINT AS failures
    FROM numbered WHERE failures > 0 AND NOT priced GROUP BY site, streak HAVING count(*) >= 3
)
SELECT *, (SELECT min(timestamp_utc) FROM runs r WHERE r.site = s.site AND priced AND timestamp_utc > ended_at)
          AS recovered_at
FROM streaks s
"""

SITE_HEALTH_DAILY = f"""
WITH {ALL_CHECKS}, checked AS (
    SELECT site, {utc_day()} AS check_date, count(*) AS n, count(*) - count(price) AS empty,
           count(*) FILTER (mismatch) AS mismatched
    FROM all_checks GROUP BY ALL
), failed AS (SELECT site, {utc_day()} AS check_date, count(*) AS errors FROM search_errors GROUP BY ALL),
days AS (
    SELECT site, check_date, coalesce(n, 0) AS checks, coalesce(empty, 0) AS empty_checks,
           coalesce(mismatched, 0) AS mismatch_checks, coalesce(errors, 0) AS failures, empty / n AS empty_share,
           sum(empty) OVER week / sum(n) OVER week AS prior_share
    FROM checked FULL JOIN failed USING (site, check_date)
    WINDOW week AS (
        PARTITION BY site ORDER BY check_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, coalesce(empty_share > prior_share + 0.2, false) AS drift FROM days
"""

FAILURE_CAUSES = """
WITH masked AS (
    SELECT *, regexp_replace(replace(split_part(error, chr(10), 1), site, '<site>'),
                             '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
    FROM search_errors
)
SELECT pattern, count(*) AS failures, count(DISTINCT site) AS sites, count(DISTINCT timestamp_utc) AS runs,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen, first(site ORDER BY n DESC, site) AS top_site
FROM (SELECT *, count(*) OVER (PARTITION BY pattern, site) AS n FROM masked) GROUP BY pattern
"""

SEARCH_COVERAGE = f"""
WITH plan AS (
    SELECT DISTINCT site, origin, destination, {TODAY} + unnest(range(31))::INT AS flight_date
    FROM watched_routes, site_rules
), evidence AS (
    SELECT {SERIES}, CASE WHEN bool_or(isfinite(price)) THEN 'priced' WHEN bool_or(notes = 'no_results') THEN 'empty'
                          WHEN count(error) > 0 THEN 'failed' END AS class
    FROM (FROM price_log UNION ALL BY NAME FROM search_errors)
    WHERE timestamp_utc >= {NOW} - INTERVAL 24 HOUR AND timestamp_utc < {NOW} GROUP BY ALL
)
SELECT site, origin, destination, count(*) FILTER (class = 'priced') AS priced,
       count(*) FILTER (class = 'empty') AS no_results, count(*) FILTER (class = 'failed') AS failed,
       count(*) FILTER (class IS NULL) AS unchecked
FROM plan LEFT JOIN evidence USING ({SERIES}) GROUP BY ALL
"""

LOG_QUALITY_AUDIT = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY site) AS site_rows,
           row_number() OVER (PARTITION BY {CHECK}, airline, price, currency, notes ORDER BY row_seq) AS copy_no
    FROM price_log
), flags AS (
    SELECT site, site_rows, row_seq, unnest([
        CASE WHEN NOT isfinite(price) OR price <= 0 THEN 'bad_price' END,
        CASE WHEN price IS NULL AND notes IS DISTINCT FROM 'no_results' THEN 'missing_price' END,
        CASE WHEN price IS NOT NULL AND notes = 'no_results' THEN 'priced_no_results' END,
        CASE WHEN isfinite(price) AND (airline IS NULL OR airline = '') THEN 'no_airline' END,
        CASE WHEN isfinite(price) AND currency IS DISTINCT FROM 'IRT' THEN 'odd_currency' END,
        CASE WHEN starts_with(notes, 'mismatch:') THEN 'mismatch' END,
        CASE WHEN flight_date < {utc_day()} THEN 'departed' END,
        CASE WHEN copy_no > 1 THEN 'repeat' END
    ]) AS rule_name
    FROM counted
)
SELECT site, rule_name, count(*) AS flagged_rows, min(row_seq) AS first_row_seq, site_rows
FROM flags WHERE rule_name IS NOT NULL GROUP BY ALL
"""

LATE_RUNS = """
SELECT timestamp_utc, count(*) AS log_rows, count(*) FILTER (delay > 0) AS late_rows,
       max(delay) / 1e6 AS max_delay_seconds
FROM (SELECT *, max(epoch_us(timestamp_utc)) OVER (ORDER BY row_seq) - epoch_us(timestamp_utc) AS delay FROM price_log)
GROUP BY timestamp_utc HAVING max(delay) > 0
"""
