-- When every import run started, how it ended and how long it took.
WITH t AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS txt FROM run_notices WHERE value IS NOT NULL
), c AS (
  SELECT * FROM t WHERE CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END
), d AS (
  SELECT topic, "partition", "offset", json_extract_string(txt, '$.job') AS job, json_extract_string(txt, '$.feed') AS feed,
    json_extract_string(txt, '$.event') AS event,
    regexp_extract(json_extract_string(txt, '$.at'), '^(\d{2})-([A-Za-z]{3})-(\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{9}) ([AaPp][Mm])$',
      ['dd', 'mon', 'yy', 'hh', 'mi', 'ss', 'ff', 'ap']) AS g
  FROM c
), timed AS (
  SELECT *, CASE WHEN g.dd <> '' THEN CAST(try_strptime(g.dd || '-' || g.mon || '-20' || g.yy || ' ' || g.hh || ':' || g.mi || ':' || g.ss || '.' || left(g.ff, 6) || ' ' || upper(g.ap),
      '%d-%b-%Y %I:%M:%S.%f %p') AS TIMESTAMPTZ) END AS event_time
  FROM d
), e AS (
  SELECT *, lead(event) OVER w AS next_event, lead(event_time) OVER w AS next_time
  FROM timed WHERE job IS NOT NULL AND feed IS NOT NULL AND event_time IS NOT NULL AND event IN ('STARTED', 'COMPLETED', 'FAILED')
  WINDOW w AS (PARTITION BY job, feed ORDER BY event_time, topic, "partition", "offset")
)
SELECT topic, "partition", "offset", job, feed, event_time AS started_at,
  CASE WHEN next_event IN ('COMPLETED', 'FAILED') THEN next_time END AS ended_at,
  CASE WHEN next_event IN ('COMPLETED', 'FAILED') THEN next_event ELSE 'OPEN' END AS status,
  CASE WHEN next_event IN ('COMPLETED', 'FAILED') THEN (epoch_us(next_time) - epoch_us(event_time)) // 1000000 END AS seconds
FROM e WHERE event = 'STARTED'
