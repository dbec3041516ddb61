SELECT status, flag, count(*) AS row_count,
       (flag = 'true' AND status = 'RETURNED') OR (flag = 'false' AND status <> 'RETURNED') AS consistent
FROM (
    SELECT coalesce(nullif(upper(trim(delivery_status, ' ')), ''), '(missing)') AS status,
           CASE lower(trim(is_returned, ' ')) WHEN 'true' THEN 'true' WHEN 'false' THEN 'false' ELSE 'other' END AS flag
    FROM raw_purchases
)
GROUP BY status, flag
