-- Each landed file's modification instant as America/Edmonton wall-clock time and date.
SELECT path, timezone('America/Edmonton', modification_time) AS local_ts,
       CAST(timezone('America/Edmonton', modification_time) AS DATE) AS local_dt
FROM landing_files
