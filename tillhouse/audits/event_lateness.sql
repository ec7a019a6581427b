WITH newest AS (
    SELECT
        event_id,
        max(max(event_time)) OVER (
            ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS seen
    FROM valid_events
    GROUP BY event_id
),
measured AS (
    SELECT
        event_time::DATE AS event_date, greatest(date_diff('second', event_time, seen), 0) AS late
    FROM valid_events
    JOIN newest USING (event_id)
)
SELECT
    event_date, count(*) AS event_count, count(*) FILTER (late > 60) AS over_minute,
    count(*) FILTER (late > 3600) AS over_hour, count(*) FILTER (late > 86400) AS over_day,
    max(late) AS max_lateness_seconds
FROM measured
GROUP BY event_date
