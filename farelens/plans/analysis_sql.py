"""DuckDB SQL equivalents of the `analysis` queries whose results are exactly specified."""

from farelens.plans.shared_sql import (
    ALL_CHECKS,
    CHECK,
    DAILY_LOWS,
    FLIGHT,
    IN_HORIZON,
    NOW,
    OFFERS,
    QUOTES,
    SERIES,
    TODAY,
    lead_hours,
    utc_day,
)

SALE_STATUS = f"""{ALL_CHECKS}, priced AS (
    SELECT {SERIES}, min(timestamp_utc) AS first_priced_at, max(timestamp_utc) AS last_priced_at,
           arg_max(price, timestamp_utc) AS last_price
    FROM all_checks WHERE price IS NOT NULL GROUP BY ALL
), status AS (
    SELECT p.*, min(timestamp_utc) FILTER (no_results AND timestamp_utc > last_priced_at) AS gone_since,
           count(*) FILTER (no_results AND timestamp_utc > last_priced_at) AS empty_checks
    FROM priced p JOIN all_checks USING ({SERIES}) GROUP BY ALL
)"""

_ADJACENT_CHECKS = f"""{ALL_CHECKS}, neighbours AS (
    SELECT *, lag(timestamp_utc) OVER w AS before_at, lag(price) OVER w AS price_before,
           lead(timestamp_utc) OVER w AS after_at, lead(price) OVER w AS price_after, count(price) OVER w AS priced
    FROM all_checks WHERE price IS NOT NULL OR no_results WINDOW w AS (PARTITION BY {SERIES} ORDER BY timestamp_utc)
)"""

ANALYSIS_REPORT = f"""
SELECT {SERIES}, origin || '->' || destination AS route, min(price) FILTER (isfinite(price)) AS min_price,
       max(price) FILTER (isfinite(price)) AS max_price, count(*) FILTER (isfinite(price)) AS offers,
       min({lead_hours()}) FILTER (notes = 'no_results') AS no_results_hours
FROM price_log WHERE isfinite(price) OR notes = 'no_results' GROUP BY ALL
"""

PRICE_HISTORY = f"""
WITH {ALL_CHECKS}
SELECT {SERIES}, count(*) AS checks, min(timestamp_utc) AS first_check, max(timestamp_utc) AS last_check,
       min(price) AS best_price, list(price ORDER BY timestamp_utc) AS prices
FROM all_checks WHERE price IS NOT NULL GROUP BY ALL
"""

PRICE_SERIES = f"""
SELECT row_seq, 'chart_' || site || '_' || origin || '-' || destination || '_' || flight_date AS chart,
       row_number() OVER (PARTITION BY {SERIES} ORDER BY timestamp_utc, row_seq) AS point_no,
       timestamp_utc, price, {lead_hours()} AS hours_to_departure
FROM price_log WHERE isfinite(price)
"""

FARE_INTERVALS = f"""
WITH {ALL_CHECKS}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES} ORDER BY timestamp_utc)
              - row_number() OVER (PARTITION BY {SERIES}, price ORDER BY timestamp_utc) AS island
    FROM all_checks
)
SELECT {SERIES}, min(timestamp_utc) AS valid_from,
       lead(min(timestamp_utc)) OVER (PARTITION BY {SERIES} ORDER BY min(timestamp_utc)) AS valid_to,
       max(timestamp_utc) AS last_seen, price, count(*) AS checks
FROM islands GROUP BY {SERIES}, price, island
"""

DAILY_PRICE_BARS = f"""
WITH {QUOTES}, bars AS (
    SELECT {SERIES}, {utc_day()} AS check_date, count(*) AS n, arg_min(price, timestamp_utc) AS open_price,
           max(price) AS high_price, min(price) AS low_price, arg_max(price, timestamp_utc) AS closing
    FROM quotes GROUP BY ALL
), days AS (
    SELECT {SERIES}, unnest(generate_series(min(check_date), max(check_date), INTERVAL 1 DAY))::DATE AS check_date
    FROM bars GROUP BY {SERIES}
)
SELECT {SERIES}, check_date, coalesce(n, 0) AS checks, open_price, high_price, low_price,
       last_value(closing IGNORE NULLS) OVER (PARTITION BY {SERIES} ORDER BY check_date) AS close_price
FROM days LEFT JOIN bars USING ({SERIES}, check_date)
"""

ROUTE_PRICE_INDEX = f"""
WITH {DAILY_LOWS}, days AS (
    SELECT origin, destination, d.check_date, count(*) AS matched_series, geomean(d.low / p.low) AS day_ratio
    FROM daily_lows d JOIN daily_lows p USING ({SERIES}) WHERE p.check_date = d.check_date - 1 GROUP BY ALL
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY origin, destination ORDER BY check_date) AS price_index FROM days
"""

SELLOUT_TRANSITIONS = f"""
WITH {_ADJACENT_CHECKS}
SELECT {CHECK}, before_at AS last_priced_at, price_before AS last_price, {lead_hours()} AS hours_to_departure
FROM neighbours WHERE price IS NULL AND price_before IS NOT NULL
"""

SOLD_OUT_SPELLS = f"""
WITH {_ADJACENT_CHECKS}
SELECT {SERIES}, min(timestamp_utc) AS started_at, max(timestamp_utc) AS last_empty_at, count(*) AS empty_checks,
       max(price_before) AS price_before, max(after_at) FILTER (price_after IS NOT NULL) AS back_at,
       max(price_after) AS price_after
FROM neighbours WHERE price IS NULL AND priced > 0 GROUP BY {SERIES}, priced
"""

SELLOUT_SURVIVAL = f"""
WITH {SALE_STATUS}, lives AS (
    SELECT *, flight_date - {utc_day("first_priced_at")} AS entry_lead,
           flight_date - {utc_day("coalesce(gone_since, last_priced_at)")} AS exit_lead
    FROM status
), days AS (
    SELECT origin, destination, days_out::INT AS days_out, count(*) AS at_risk,
           count(gone_since) FILTER (days_out = exit_lead) AS sold_out
    FROM (SELECT *, unnest(generate_series(exit_lead, entry_lead)) AS days_out FROM lives) GROUP BY ALL
)
SELECT *, product(1 - sold_out / at_risk) OVER (PARTITION BY origin, destination ORDER BY days_out DESC) AS survival
FROM days
"""

STALE_FARES = f"""
WITH {SALE_STATUS}
SELECT {SERIES}, last_price AS price, last_priced_at, empty_checks,
       (epoch_us({NOW}) - epoch_us(last_priced_at)) / 3.6e9 AS age_hours,
       CASE WHEN empty_checks > 0 THEN 'sold_out' WHEN age_hours > 24 THEN 'old' END AS reason
FROM status WHERE {IN_HORIZON} AND reason IS NOT NULL
"""

LEAD_TIME_PRICE_CURVE = f"""
WITH {QUOTES}, scaled AS (
    SELECT *, price / median(price) OVER (PARTITION BY {SERIES}) AS ratio
    FROM quotes QUALIFY count(*) OVER (PARTITION BY {SERIES}) >= 6
)
SELECT origin, destination, (floor({lead_hours()} / 12) * 12)::INT AS lead_hours, count(*) AS quotes,
       count(DISTINCT (site, flight_date)) AS series_count,
       avg(ratio) AS mean_relative, median(ratio) AS median_relative
FROM scaled GROUP BY ALL
"""

BEST_BOOKING_LEAD = f"""
WITH {QUOTES}, series AS (
    SELECT {SERIES}, min(price) AS low, arg_max(price, timestamp_utc) AS final_price,
           first({lead_hours()} ORDER BY price, timestamp_utc DESC) AS low_lead
    FROM quotes WHERE flight_date < {TODAY} GROUP BY {SERIES} HAVING count(*) >= 6
)
SELECT origin, destination, count(*) AS series_count, median(low_lead) AS median_low_lead,
       avg(final_price / low) AS mean_final_ratio, count(*) FILTER (final_price = low) AS lowest_at_end
FROM series GROUP BY ALL
"""

BUY_PRICE_LIMITS = f"""
WITH RECURSIVE {DAILY_LOWS}, lows AS (
    SELECT origin, destination, (flight_date - check_date)::INT AS days_out, low,
           dense_rank() OVER (PARTITION BY origin, destination ORDER BY flight_date - check_date) AS step
    FROM daily_lows WHERE flight_date < {TODAY} AND check_date <= flight_date
), limits AS (
    SELECT origin, destination, days_out, count(*) AS samples,
           NULL::DOUBLE AS buy_limit, avg(low) AS expected_cost, step
    FROM lows WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT origin, destination, l.days_out, count(*), p.expected_cost, avg(least(low, p.expected_cost)), l.step
    FROM limits p JOIN lows l USING (origin, destination) WHERE l.step = p.step + 1 GROUP BY ALL
)
SELECT * EXCLUDE (step) FROM limits
"""

SITE_PRICE_GAPS = f"""
WITH {QUOTES}, pairs AS (
    SELECT q.site, o.site AS other_site, {FLIGHT}, q.timestamp_utc, q.price, arg_max(o.price, o.timestamp_utc) AS other
    FROM quotes q JOIN quotes o USING ({FLIGHT})
    WHERE q.site != o.site AND o.timestamp_utc BETWEEN q.timestamp_utc - INTERVAL 6 HOUR AND q.timestamp_utc
    GROUP BY ALL
)
SELECT site, other_site, count(*) AS comparisons, count(*) FILTER (price < other) AS cheaper,
       count(*) FILTER (price = other) AS tied, avg(price / other) AS mean_ratio
FROM pairs GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH {OFFERS},
medians AS (SELECT {FLIGHT}, median(price) AS median_price FROM offers GROUP BY {FLIGHT} HAVING count(*) >= 6),
gaps AS (SELECT *, abs(price - median_price) AS gap FROM offers JOIN medians USING ({FLIGHT})),
mads AS (SELECT {FLIGHT}, median(gap) AS mad FROM gaps GROUP BY ALL)
SELECT row_seq, {SERIES}, price, median_price, mad, if(price < median_price, 'low', 'high') AS side
FROM gaps JOIN mads USING ({FLIGHT}) WHERE gap > 6 * mad AND gap > median_price / 2
"""

COMMON_FARES = """
SELECT origin, destination, price, count(*) AS estimated_offers,
       (sum(count(*)) OVER (PARTITION BY origin, destination))::BIGINT AS route_offers
FROM price_log WHERE isfinite(price) GROUP BY origin, destination, price
QUALIFY estimated_offers >= route_offers * 0.015::DOUBLE
"""

AIRLINE_RANKING = f"""
WITH judged AS (
    SELECT *, price = min(price) OVER (PARTITION BY {CHECK}) AS won FROM price_log WHERE isfinite(price) AND price > 0
), records AS (
    SELECT origin, destination, airline, count(*) AS offers, count(DISTINCT ({CHECK})) AS checks,
           count(DISTINCT ({CHECK})) FILTER (won) AS wins, min(price) AS min_price
    FROM judged WHERE airline IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY origin, destination ORDER BY wins DESC) AS win_rank FROM records
"""
