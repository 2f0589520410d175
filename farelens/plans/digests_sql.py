"""DuckDB SQL equivalents of the `digests` queries, excluding the formatted digest text."""

from farelens.plans.defaults import FIRST_DIGEST_DATE
from farelens.plans.shared_sql import (
    COMMANDS,
    FLIGHT,
    IN_HORIZON,
    OFFERS,
    SERIES,
    TODAY,
    utc_day,
)

_UPCOMING_OFFERS = (
    f"offers AS (SELECT * FROM price_log WHERE isfinite(price) AND {IN_HORIZON})"
)
_FARE_COLUMNS = f"{FLIGHT}, airline, price, currency"
_TREND_COLUMNS = "checks, trend, low, floor_index, checks_since_low"


def _current_offers_cte(keys: str = SERIES) -> str:
    return f"""current_offers AS (
        SELECT * FROM offers QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY {keys})
    )"""


def _qualify_cheapest(keys: str = "origin, destination") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY price, timestamp_utc, row_seq) = 1"


def _trend_ctes(keys: str = FLIGHT) -> str:
    return f"""lists AS (
        SELECT {keys}, list(price ORDER BY timestamp_utc) AS p
        FROM (SELECT {keys}, timestamp_utc, min(price) AS price FROM offers GROUP BY ALL) GROUP BY ALL
    ), trends AS (
        SELECT {keys}, p[-1] AS last_price, len(p) AS checks,
               CASE WHEN checks < 6 THEN 'insufficient'
                    WHEN (p[-3] + p[-2] + p[-1]) / 3 < (p[-6] + p[-5] + p[-4]) / 3 * 0.98 THEN 'down'
                    WHEN (p[-3] + p[-2] + p[-1]) / 3 > (p[-6] + p[-5] + p[-4]) / 3 * 1.02 THEN 'up'
                    ELSE 'flat' END AS trend,
               if(checks < 6, NULL, list_min(p)) AS low,
               checks - list_position(list_reverse(p), low) AS floor_index,
               checks - 1 - floor_index AS checks_since_low
        FROM lists
    )"""


LATEST_SNAPSHOT = f"WITH {OFFERS}, {_current_offers_cte()} SELECT * EXCLUDE (notes) FROM current_offers"

FLIGHT_TREND_FLOOR = f"WITH {OFFERS}, {_trend_ctes()} SELECT * FROM trends"

CHEAPEST_NOW = f"""
WITH {_UPCOMING_OFFERS}, {_current_offers_cte()} SELECT {_FARE_COLUMNS} FROM current_offers ORDER BY price, timestamp_utc, row_seq LIMIT 1
"""

CHEAPEST_BY_ROUTE = f"WITH {_UPCOMING_OFFERS}, {_current_offers_cte()} SELECT {_FARE_COLUMNS} FROM current_offers {_qualify_cheapest()}"

CHEAPEST_NEXT_DAYS = f"""
WITH {_UPCOMING_OFFERS}, {_current_offers_cte()} SELECT {_FARE_COLUMNS} FROM current_offers WHERE flight_date <= {TODAY} + 5 {_qualify_cheapest()}
"""

ROUTE_DIGEST = f"SELECT {_FARE_COLUMNS}, {_TREND_COLUMNS} FROM ({CHEAPEST_BY_ROUTE}) JOIN ({FLIGHT_TREND_FLOOR}) USING ({FLIGHT})"

ROUTE_MEDIAN = f"""
WITH {_UPCOMING_OFFERS}, medians AS (SELECT origin, destination, median(price) AS median_price FROM offers GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY median_price, origin, destination) AS position
FROM medians QUALIFY count(*) OVER () >= 2
"""

WEEKDAY_MEAN = f"""
WITH {_UPCOMING_OFFERS}, means AS (SELECT dayname(flight_date) AS weekday, avg(price) AS mean_price FROM offers GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY mean_price, weekday) AS position
FROM means WHERE (SELECT count(DISTINCT flight_date) FROM offers) >= 3
"""

COVERAGE_COUNTS = f"""
WITH {_UPCOMING_OFFERS}
SELECT count(*) AS offers, count(DISTINCT (origin, destination)) AS routes, count(DISTINCT flight_date) AS flight_dates
FROM offers
"""

DAILY_DIGEST = f"""
WITH seen AS ({COVERAGE_COUNTS}), lines AS (
    SELECT 'count' AS section, 1::BIGINT AS position, offers AS n FROM seen WHERE offers > 0
    UNION ALL BY NAME
    SELECT if(EXISTS (FROM price_log WHERE isfinite(price)), 'no_flights', 'no_prices') AS section, 1 AS position
    FROM seen WHERE offers = 0
    UNION ALL BY NAME
    SELECT 'next_days' AS section, row_number() OVER (ORDER BY origin, destination) AS position, *
    FROM ({CHEAPEST_NEXT_DAYS})
    UNION ALL BY NAME
    SELECT 'cheapest_now' AS section, 1 AS position, * FROM ({CHEAPEST_NOW})
    UNION ALL BY NAME
    SELECT 'by_route' AS section, row_number() OVER (ORDER BY origin, destination) AS position, *, checks AS n
    FROM ({ROUTE_DIGEST})
    UNION ALL BY NAME
    SELECT 'medians' AS section, *, median_price AS price FROM ({ROUTE_MEDIAN})
    UNION ALL BY NAME
    SELECT 'weekdays' AS section, *, mean_price AS price FROM ({WEEKDAY_MEAN})
    UNION ALL BY NAME
    SELECT 'too_few_dates' AS section, 1 AS position, flight_dates AS n FROM seen WHERE flight_dates IN (1, 2)
)
SELECT section, position, {FLIGHT}, weekday, airline, price, currency, n, trend, low, floor_index, checks_since_low
FROM lines
"""

DIGEST_BACKFILL = f"""
WITH mornings AS (
    SELECT day::DATE AS digest_date FROM generate_series(DATE '{FIRST_DIGEST_DATE}', {TODAY}, INTERVAL 1 DAY) d(day)
), offers AS (
    SELECT * FROM mornings JOIN price_log ON flight_date BETWEEN digest_date AND digest_date + 20
    WHERE isfinite(price) AND epoch_us(timestamp_utc) < epoch_us(digest_date + INTERVAL 6 HOUR)
), {_current_offers_cte(f"digest_date, {SERIES}")}, {_trend_ctes(f"digest_date, {FLIGHT}")}
SELECT digest_date, {FLIGHT}, price, {_TREND_COLUMNS}
FROM (SELECT * FROM current_offers {_qualify_cheapest("digest_date, origin, destination")})
JOIN trends USING (digest_date, {FLIGHT})
"""

FARES_AT_REQUEST_TIME = f"""
WITH {COMMANDS}, requests AS (SELECT * FROM commands WHERE command = '/check'),
checks AS (
    SELECT {SERIES}, timestamp_utc, min(price) AS price, first(row_seq ORDER BY price, row_seq) AS row_seq,
           count(*) AS offers, lead(timestamp_utc) OVER (PARTITION BY {SERIES} ORDER BY timestamp_utc) AS replaced_at
    FROM price_log WHERE isfinite(price) GROUP BY {SERIES}, timestamp_utc
), ranked AS (SELECT *, row_number() OVER (ORDER BY price, timestamp_utc, row_seq) AS merit FROM checks),
seen AS (
    SELECT update_id, sum(offers)::BIGINT AS total,
           min(merit) FILTER (replaced_at IS NULL OR replaced_at > received_at) AS merit
    FROM requests JOIN ranked ON timestamp_utc <= received_at
    WHERE flight_date - {utc_day("received_at")} BETWEEN 0 AND 20 GROUP BY ALL
)
SELECT update_id, received_at, coalesce(total, 0) AS offers, {SERIES}, price
FROM requests LEFT JOIN seen USING (update_id) LEFT JOIN ranked USING (merit)
"""
