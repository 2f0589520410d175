"""DuckDB SQL equivalents of the `alerts` queries, excluding message text."""

from farelens.plans.shared_sql import CHECK, NOW, OFFERS, QUOTES, SERIES, TODAY, utc_day

CHECKS = f"""checks AS (
    SELECT {CHECK}, min(price) AS price, count(*) AS offers, min(row_seq) AS arrival,
           min(row_seq) FILTER (price != 0) AS first_offer, first(airline ORDER BY price, row_seq) AS cheapest_airline
    FROM offers GROUP BY ALL
)"""

OPENING_BASELINES = f"""openings AS (
    SELECT {CHECK}, price, offers, min(price) OVER (
        PARTITION BY {SERIES} ORDER BY timestamp_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM checks
)"""

# Recursively scans each check's offers in order, starting from the baseline in `openings`.
# Requires a `tested` CTE containing the offers with a `trial` ID and its threshold `factor`.
DROPS = f"""queue AS (
    SELECT *, row_number() OVER (PARTITION BY trial, {CHECK} ORDER BY row_seq) AS turn,
           dense_rank() OVER (ORDER BY trial, {CHECK}) AS walk_no
    FROM tested
), walk AS (
    SELECT walk_no, turn, q.price, factor, baseline FROM queue q JOIN openings USING ({CHECK}) WHERE turn = 1
    UNION ALL
    SELECT q.walk_no, q.turn, q.price, q.factor, if(w.price <= w.baseline * w.factor, w.price, w.baseline)
    FROM walk w JOIN queue q ON q.walk_no = w.walk_no AND q.turn = w.turn + 1
), drops AS (
    SELECT trial, row_seq, timestamp_utc, {SERIES}, airline, q.price, currency, baseline,
           (1 - q.price / nullif(baseline, 0)) * 100 AS drop_pct
    FROM queue q JOIN walk USING (walk_no, turn) WHERE q.price <= baseline * q.factor
)"""

HISTORIES = f"""histories AS (
    SELECT *, list(price) OVER (PARTITION BY {SERIES} ORDER BY timestamp_utc) AS prices,
           (flight_date - {utc_day()})::INT AS days_out
    FROM checks
)"""

# Applies the buy rules to `histories`, where the last element of `prices` is the current check's price.
FEATURES = """features AS (
    SELECT *, len(prices) AS check_no, prices[-2] AS previous_price, list_min(prices) AS low,
           list_min(recent) AS min6, list_max(recent) AS max6, list_sum(recent) / len(recent) AS mean6,
           check_no >= 6 AND mean6 != 0 AND (max6 - min6) / mean6 < 0.01 AS flat,
           check_no >= 6 AND price > previous_price * 1.02 AND previous_price <= low * 1.05 AS tick_up,
           check_no >= 6 AND days_out <= 3 AND price <= low * 1.10 AS urgency
    FROM (SELECT *, prices[greatest(len(prices) - 5, 1):] AS recent FROM histories)
)"""

SIGNAL_COLUMNS = f"{CHECK}, price, previous_price, low, days_out, flat, tick_up, urgency, airline, currency"

SIGNALS = f"""signals AS (
    SELECT f.*, o.airline, o.currency
    FROM features f JOIN offers o ON o.row_seq = f.first_offer
    WHERE flat OR tick_up OR urgency
    QUALIFY f.price IS DISTINCT FROM
        lag(f.price) OVER (PARTITION BY f.site, f.origin, f.destination, f.flight_date ORDER BY f.timestamp_utc)
)"""

DROP_ALERTS = f"""
WITH RECURSIVE {OFFERS}, {CHECKS}, {OPENING_BASELINES},
tested AS (SELECT *, 0 AS trial, 0.95::DOUBLE AS factor FROM offers), {DROPS}
SELECT * EXCLUDE (trial) FROM drops
"""

SAME_DAY_DROP_ALERTS = f"""
WITH RECURSIVE {OFFERS}, {CHECKS}, {OPENING_BASELINES},
tested AS (SELECT *, 0 AS trial, 0.98::DOUBLE AS factor FROM offers WHERE flight_date = {utc_day()}), {DROPS}
SELECT * EXCLUDE (trial) FROM drops
"""

DROP_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {OFFERS}, {CHECKS}, {OPENING_BASELINES},
trials AS (SELECT unnest([1, 2, 3, 5, 10, 20]) AS trial, unnest([0.99, 0.98, 0.97, 0.95, 0.9, 0.8])::DOUBLE AS factor),
tested AS (SELECT * FROM offers, trials), {DROPS},
lows AS (SELECT {SERIES}, min(price) AS final_low FROM offers GROUP BY ALL)
SELECT trial AS threshold_pct, count(row_seq) AS alerts,
       count(DISTINCT ({CHECK})) FILTER (row_seq IS NOT NULL) AS checks,
       count(DISTINCT ({SERIES})) FILTER (row_seq IS NOT NULL) AS series_count,
       count(*) FILTER (price = final_low) AS at_final_low
FROM trials LEFT JOIN (SELECT * FROM drops JOIN lows USING ({SERIES})) USING (trial) GROUP BY trial
"""

SERIES_FEATURES = f"""
WITH {OFFERS}, {CHECKS}, {HISTORIES}, {FEATURES}
SELECT {CHECK}, check_no, price, previous_price, low, min6, max6, mean6, days_out, flat, tick_up, urgency FROM features
"""

BUY_SIGNALS = f"""
WITH {OFFERS}, {CHECKS}, {HISTORIES}, {FEATURES}, {SIGNALS}
SELECT {SIGNAL_COLUMNS}, cheapest_airline FROM signals
"""

UNSENT_SIGNALS = f"""
WITH {OFFERS}, {CHECKS},
histories AS (
    SELECT {SERIES}, list(price ORDER BY timestamp_utc) AS prices, arg_max(price, timestamp_utc) AS price,
           flight_date - {TODAY} AS days_out
    FROM checks GROUP BY {SERIES}
    HAVING bool_or(first_offer IS NOT NULL AND timestamp_utc >= {NOW} - INTERVAL 24 HOUR)
), {FEATURES}
SELECT {SERIES}, price, previous_price, low, flat, tick_up, urgency, last_sent_price
FROM features LEFT JOIN sent_signals USING ({SERIES})
WHERE (flat OR tick_up OR urgency) AND price IS DISTINCT FROM last_sent_price
"""

BUY_SIGNAL_BACKTEST = f"""
WITH {OFFERS}, {CHECKS}, {HISTORIES}, {FEATURES}, {SIGNALS}, {QUOTES},
judged AS (
    SELECT s.first_offer, s.price, flat, tick_up, urgency,
           min(q.price) FILTER (q.timestamp_utc > s.timestamp_utc) AS best,
           arg_max(q.price, q.timestamp_utc) FILTER (q.timestamp_utc > s.timestamp_utc) AS newest
    FROM signals s JOIN quotes q USING ({SERIES}) WHERE s.price > 0 AND flight_date < {TODAY} GROUP BY ALL
), reasons AS (SELECT unnest(['flat', 'tick_up', 'urgency']) AS reason)
SELECT reason, count(price) AS signals, count(best) AS judged, count(*) FILTER (best <= price * 0.95) AS regrets,
       avg(price / best) AS mean_vs_best, avg(price / newest) AS mean_vs_last
FROM reasons LEFT JOIN judged ON CASE reason WHEN 'flat' THEN flat WHEN 'tick_up' THEN tick_up ELSE urgency END
GROUP BY reason
"""
