-- Per line: Traefik if it fits, else Combined (RE2 patterns, strptime timestamps).
WITH lines AS (
  SELECT file, line_no, any_value(line) AS line FROM access_lines WHERE line <> '' GROUP BY file, line_no
), m AS (
  SELECT file, line_no, line,
    regexp_matches(line, '^([^\t\n\f\r ]+) [^\t\n\f\r ]+ ([^\t\n\f\r ]+) \[([^\]]+)\] "([^\t\n\f\r ]+) ([^\t\n\f\r ]+) ([^"]+)" (\d+) (\d+) "([^"]*)" "([^"]*)" \d+ "([^"]*)" "([^"]*)" (\d+)ms') AS t_match,
    regexp_extract(line, '^([^\t\n\f\r ]+) [^\t\n\f\r ]+ ([^\t\n\f\r ]+) \[([^\]]+)\] "([^\t\n\f\r ]+) ([^\t\n\f\r ]+) ([^"]+)" (\d+) (\d+) "([^"]*)" "([^"]*)" \d+ "([^"]*)" "([^"]*)" (\d+)ms', ['ip', 'usr', 'ts', 'method', 'path', 'protocol', 'status', 'bytes', 'referer', 'ua', 'router', 'backend', 'dur']) AS t,
    regexp_matches(line, '^([^\t\n\f\r ]+) [^\t\n\f\r ]+ ([^\t\n\f\r ]+) \[([^\]]+)\] "([^\t\n\f\r ]+) ([^\t\n\f\r ]+) ([^"]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"(?:[\t\n\f\r ]+([^\t\n\f\r ]+))?') AS c_match,
    regexp_extract(line, '^([^\t\n\f\r ]+) [^\t\n\f\r ]+ ([^\t\n\f\r ]+) \[([^\]]+)\] "([^\t\n\f\r ]+) ([^\t\n\f\r ]+) ([^"]+)" (\d+) (\d+|-) "([^"]*)" "([^"]*)"(?:[\t\n\f\r ]+([^\t\n\f\r ]+))?', ['ip', 'usr', 'ts', 'method', 'path', 'protocol', 'status', 'bytes', 'referer', 'ua', 'secs']) AS c
  FROM lines
), v AS (
  SELECT *,
    try_strptime(t.ts, '%d/%b/%Y:%H:%M:%S %z') AS t_ts,
    TRY_CAST(t.status AS INTEGER) AS t_status, TRY_CAST(t.bytes AS BIGINT) AS t_bytes, TRY_CAST(t.dur AS BIGINT) AS t_dur,
    try_strptime(c.ts, '%d/%b/%Y:%H:%M:%S %z') AS c_ts,
    TRY_CAST(c.status AS INTEGER) AS c_status,
    CASE WHEN c.bytes = '-' THEN 0 ELSE TRY_CAST(c.bytes AS BIGINT) END AS c_bytes,
    CASE WHEN regexp_full_match(c.secs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round(CAST(c.secs AS DOUBLE) * 1000) AS BIGINT) ELSE 0 END AS c_dur
  FROM m
), f AS (
  SELECT *,
    t_match AND t_ts IS NOT NULL AND t_status IS NOT NULL AND t_bytes IS NOT NULL AND t_dur IS NOT NULL AS t_ok,
    c_match AND c_ts IS NOT NULL AND c_status IS NOT NULL AND c_bytes IS NOT NULL AND c_dur IS NOT NULL AS c_ok
  FROM v
)
SELECT file, line_no,
  CASE WHEN t_ok THEN t.ip ELSE c.ip END AS ip,
  CASE WHEN t_ok THEN t_ts ELSE c_ts END AS ts,
  CASE WHEN t_ok THEN t.method ELSE c.method END AS method,
  CASE WHEN t_ok THEN t.path ELSE c.path END AS path,
  CASE WHEN t_ok THEN t.protocol ELSE c.protocol END AS protocol,
  CASE WHEN t_ok THEN t_status ELSE c_status END AS status,
  CASE WHEN t_ok THEN t_bytes ELSE c_bytes END AS bytes,
  CASE WHEN (CASE WHEN t_ok THEN t.referer ELSE c.referer END) = '-' THEN '' ELSE (CASE WHEN t_ok THEN t.referer ELSE c.referer END) END AS referer,
  CASE WHEN (CASE WHEN t_ok THEN t.ua ELSE c.ua END) = '-' THEN '' ELSE (CASE WHEN t_ok THEN t.ua ELSE c.ua END) END AS user_agent,
  CASE WHEN t_ok THEN (CASE WHEN t.router = '-' THEN '' ELSE t.router END) ELSE 'server' END AS router,
  CASE WHEN t_ok THEN (CASE WHEN t.backend = '-' THEN '' ELSE t.backend END) ELSE '' END AS backend,
  CASE WHEN t_ok THEN t_dur ELSE c_dur END AS duration_ms,
  CASE WHEN t_ok THEN 'traefik' ELSE 'combined' END AS format
FROM f WHERE t_ok OR c_ok
