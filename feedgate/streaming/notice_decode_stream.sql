-- Typed payload fields of every decodable notification record.
WITH t AS (
  SELECT n.*, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt FROM import_notices n
), c AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN NOT (CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END) THEN 'bad_json' END AS reason
  FROM t
), d AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.job') END AS job, CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.feed') END AS feed,
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.event') END AS event, CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.at') END AS at_text,
    CASE WHEN reason IS NULL THEN json_extract_string(txt, '$.user') END AS "user"
  FROM c WHERE reason IS NULL
), p AS (
  SELECT *, regexp_extract(at_text, '^(\d{2})-([A-Za-z]{3})-(\d{2}) (\d{2})\.(\d{2})\.(\d{2})\.(\d{9}) ([AaPp][Mm])$',
    ['dd', 'mon', 'yy', 'hh', 'mi', 'ss', 'ff', 'ap']) AS g
  FROM d
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", job, feed, event, at_text, "user",
    CASE WHEN g.dd <> '' AND CAST(g.hh AS INT) BETWEEN 1 AND 12
         AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(g.mon)) > 0
         AND CAST(g.mi AS INT) < 60 AND CAST(g.ss AS INT) < 60
         AND CAST(g.dd AS INT) BETWEEN 1 AND day(last_day(make_date(2000 + CAST(g.yy AS INT),
               list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(g.mon)), 1)))
    THEN CAST(make_timestamp(2000 + CAST(g.yy AS INT),
           list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(g.mon)),
           CAST(g.dd AS INT),
           CASE WHEN upper(g.ap) = 'AM' THEN (CASE WHEN CAST(g.hh AS INT) = 12 THEN 0 ELSE CAST(g.hh AS INT) END)
                ELSE (CASE WHEN CAST(g.hh AS INT) = 12 THEN 12 ELSE CAST(g.hh AS INT) + 12 END) END,
           CAST(g.mi AS INT), CAST(g.ss AS INT) + CAST(rpad(left(g.ff, 6), 6, '0') AS INT) / 1e6) AS TIMESTAMPTZ)
    END AS event_time
  FROM p
)
SELECT * FROM decoded
