"""DuckDB SQL equivalents of the exact (non-approximate) plans in :mod:`flatworth.plans.marts`."""

from flatworth.plans.inputs_sql import (
    LISTINGS,
    HAS_FEATURES_AND_PRICE,
    REQUESTS,
    VALUE_COLUMNS,
)

_HAS_ADDRESS_AND_PRICE = "city IS NOT NULL AND street IS NOT NULL AND price IS NOT NULL"

STREET_PRICE_MART = f"""
    SELECT city, street, count(*) AS n_listings, avg(price) AS mean_price,
        median(CAST(price AS DOUBLE)) AS median_price, max(created_at) AS last_created_at
    FROM flats WHERE {_HAS_ADDRESS_AND_PRICE} GROUP BY ALL"""

REFRESH_PRICE_MART = f"""
    SELECT city, street, count(*) AS n_listings, avg(price) AS mean_price,
        min(price) AS min_price, max(price) AS max_price
    FROM (
        SELECT city, street, price, created_at FROM flats
        UNION ALL SELECT city, street, price, CAST(sent_at AS DATE) FROM {LISTINGS})
    WHERE {_HAS_ADDRESS_AND_PRICE} AND created_at BETWEEN DATE '2025-03-10' AND DATE '2025-04-06'
    GROUP BY ALL"""

CITY_PRICE_TREND = """
    WITH weeks AS (
        SELECT city, rooms, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS n_listings,
            median(CAST(price AS DOUBLE)) AS median_price, sum(price) AS total
        FROM flats WHERE city IS NOT NULL AND rooms IS NOT NULL AND price > 0 GROUP BY ALL)
    SELECT w.city, w.rooms, w.week_start, w.n_listings, w.median_price,
        w.median_price / max(past.median_price) FILTER (past.week_start = w.week_start - 7) AS week_ratio,
        sum(past.total) / sum(past.n_listings) AS mean_price_4w
    FROM weeks w
    JOIN weeks past ON past.city = w.city AND past.rooms = w.rooms AND w.week_start - past.week_start BETWEEN 0 AND 21
    GROUP BY w.city, w.rooms, w.week_start, w.n_listings, w.median_price"""

RAW_TO_MART_STREAM = f"""
    WITH tidied AS (
        SELECT * EXCLUDE (city, street), trim(regexp_replace(COLUMNS('^city|street$'), '[ \\t\\r\\n\\xA0]+', ' ', 'g'))
        FROM (
            SELECT false AS streamed, 0 AS id, {VALUE_COLUMNS} FROM flats
            UNION ALL BY NAME SELECT true AS streamed, id, {VALUE_COLUMNS}, sent_at, msg_offset FROM {LISTINGS})),
    listings AS (
        SELECT * FROM tidied
        WHERE id IS NOT NULL AND {HAS_FEATURES_AND_PRICE} AND price > 0
            AND length(city) BETWEEN 1 AND 100 AND length(street) BETWEEN 1 AND 100
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id, city, street, floor, rooms, CASE WHEN NOT streamed THEN price END
            ORDER BY sent_at DESC, msg_offset DESC))
    SELECT city, street, count(*) AS n_listings, count(*) FILTER (streamed) AS n_streamed, avg(price) AS mean_price,
        median(CAST(price AS DOUBLE)) AS median_price
    FROM listings GROUP BY ALL"""

POINT_IN_TIME_MARKET_FEATURES = f"""
    SELECT r.msg_offset, count(l.price) AS n_city, avg(l.price) AS city_mean_price,
        count(l.price) FILTER (l.street = r.street) AS n_address,
        avg(l.price) FILTER (l.street = r.street) AS address_mean_price
    FROM (SELECT * FROM {REQUESTS} WHERE city IS NOT NULL AND street IS NOT NULL) r
    LEFT JOIN (
        SELECT * FROM (
            SELECT city, street, price, CAST(created_at + 1 AS TIMESTAMP) AS known_at FROM flats
            UNION ALL SELECT city, street, price, sent_at FROM {LISTINGS})
        WHERE {_HAS_ADDRESS_AND_PRICE}) l
    ON l.city = r.city AND l.known_at < r.sent_at AND l.known_at >= r.sent_at - INTERVAL 672 HOURS
    GROUP BY r.msg_offset"""
