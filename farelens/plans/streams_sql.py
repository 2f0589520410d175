"""DuckDB SQL for the final output of the `streams` queries that have no batch equivalent. Excludes message text."""

from farelens.plans.alerts_sql import CHECKS, DROPS, FEATURES, SIGNAL_COLUMNS, SIGNALS
from farelens.plans.analysis_sql import SALE_STATUS
from farelens.plans.digests_sql import CHEAPEST_NOW, COVERAGE_COUNTS
from farelens.plans.shared_sql import (
    CHECK,
    COMMANDS,
    OFFERS,
    SERIES,
    lead_hours,
    utc_day,
)

_ARRIVAL_WINDOW = f"PARTITION BY {SERIES} ORDER BY arrival"
_IS_ON_TIME = f"timestamp_utc = max(timestamp_utc) OVER ({_ARRIVAL_WINDOW})"

STREAM_DROP_ALERTS = f"""
WITH RECURSIVE {OFFERS}, {CHECKS}, openings AS (
    SELECT {CHECK}, min(price) OVER ({_ARRIVAL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline
    FROM checks QUALIFY {_IS_ON_TIME}
), tested AS (SELECT *, 0 AS trial, 0.95::DOUBLE AS factor FROM offers), {DROPS}
SELECT * EXCLUDE (trial) FROM drops
"""

STREAM_BUY_SIGNALS = f"""
WITH {OFFERS}, {CHECKS}, histories AS (
    SELECT * EXCLUDE (seen), [entry.price FOR entry IN list_sort(seen)] AS prices,
           (flight_date - {utc_day()})::INT AS days_out
    FROM (SELECT *, list(struct_pack(timestamp_utc, price)) OVER ({_ARRIVAL_WINDOW}) AS seen FROM checks QUALIFY {_IS_ON_TIME})
), {FEATURES}, {SIGNALS}
SELECT {SIGNAL_COLUMNS} FROM signals
"""

STREAM_CHAT_REPLIES = f"""
WITH {COMMANDS},
kinds(command, position, kind) AS (VALUES ('/help', 1, 'help'), ('/check', 1, 'wait'), ('/check', 2, 'digest'))
SELECT update_id, position, kind, if(kind = 'digest', (SELECT offers FROM ({COVERAGE_COUNTS})), NULL) AS offers,
       if(kind = 'digest', (SELECT price FROM ({CHEAPEST_NOW})), NULL) AS cheapest_price
FROM commands JOIN kinds USING (command)
"""

STREAM_CHAT_OUTAGE = f"""
SELECT update_id, position, if(failed, 'error', kind) AS kind, if(failed, NULL, offers) AS offers,
       if(failed, NULL, cheapest_price) AS cheapest_price
FROM (
    SELECT *, kind = 'digest' AND update_id IN (
        SELECT update_id FROM chat_updates
        WHERE received_at >= TIMESTAMPTZ '2025-02-20 00:00:00+00' AND received_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    ) AS failed
    FROM ({STREAM_CHAT_REPLIES})
)
"""

STREAM_CURRENT_FARES = f"""
WITH newest AS (
    SELECT *, min(price) FILTER (isfinite(price)) OVER (PARTITION BY {SERIES}) AS best_price
    FROM price_log QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY {SERIES})
)
SELECT {SERIES}, timestamp_utc AS checked_at, count(*) FILTER (isfinite(price)) AS offers,
       min(price) FILTER (isfinite(price)) AS price,
       first(airline ORDER BY price, row_seq) FILTER (isfinite(price)) AS airline, best_price
FROM newest GROUP BY ALL
"""

STREAM_SELLOUTS = f"""
WITH {SALE_STATUS}
SELECT * EXCLUDE (first_priced_at), {lead_hours("gone_since")} AS hours_to_departure FROM status WHERE empty_checks > 0
"""

STREAM_ROUTE_LOWS = """
SELECT origin, destination, to_timestamp((epoch_us(timestamp_utc) // 21600000000 - back) * 21600) AS window_start,
       count(*) AS offers, min(price) AS min_price, avg(price) AS mean_price
FROM (SELECT *, unnest(range(4)) AS back FROM price_log WHERE isfinite(price) AND price > 0) GROUP BY ALL
"""
