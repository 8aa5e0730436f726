-- File counts and bytes per landing category: empty, part, snapshot or other.
SELECT CASE WHEN length = 0 THEN 'empty'
            WHEN file_name IS NOT NULL AND is_part THEN 'part'
            WHEN file_name IS NOT NULL THEN 'snapshot'
            ELSE 'other' END AS category,
       CAST(COUNT(*) AS BIGINT) AS file_count, CAST(SUM(length) AS BIGINT) AS total_bytes
FROM @landing_parsed_paths@ AS p
GROUP BY 1
