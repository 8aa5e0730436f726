-- Each landed path with the last batch file name among its segments (table, real date, url, is_part).
WITH segs AS (
  SELECT path, length, modification_time, string_split(path, '/') AS s FROM landing_files
), exploded AS (
  SELECT path, generate_subscripts(s, 1) AS i, unnest(s) AS seg FROM segs
), hits AS (
  SELECT path, MAX(i) AS pos FROM exploded
  WHERE regexp_full_match(seg, '(calendar|inventory|product|sales|store)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv')
    AND strftime(try_strptime(regexp_extract(seg, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d'), '%Y-%m-%d')
        = regexp_extract(seg, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1)
  GROUP BY path
)
SELECT g.path, g.length, g.modification_time,
       g.s[h.pos] AS file_name,
       regexp_extract(g.s[h.pos], '^(calendar|inventory|product|sales|store)_', 1) AS table_name,
       CAST(regexp_extract(g.s[h.pos], '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS batch_dt,
       array_to_string(g.s[1:h.pos], '/') AS url,
       COALESCE(h.pos < len(g.s), FALSE) AS is_part
FROM segs g LEFT JOIN hits h ON g.path = h.path
