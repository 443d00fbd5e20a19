"""DuckDB SQL equivalents of the plans in :mod:`flatworth.plans.publishing`."""

from flatworth.plans.inputs_sql import STREET_ARCHIVE

STREET_LISTS_WITH_FALLBACK = rf"""
    SELECT fetch_id, street, count(*) AS weight, from_archive
    FROM (
        SELECT fetch_id, false AS from_archive,
            split_part(regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ',', 1) AS street
        FROM (SELECT fetch_id, unnest(string_split(body, chr(10))[2:]) AS line FROM street_feed WHERE http_status = 200)
        UNION ALL
        SELECT fetch_id, true, name FROM street_feed, {STREET_ARCHIVE} WHERE http_status IS DISTINCT FROM 200)
    WHERE street <> ''
    GROUP BY ALL"""
