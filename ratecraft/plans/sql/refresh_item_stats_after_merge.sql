WITH candidates AS (
  SELECT user_id, item_id, rating, epoch_s, 0 AS is_line, NULL AS received_at, NULL AS source_file, NULL AS line_no FROM r
  UNION ALL
  SELECT user_id, item_id, rating, epoch_s, 1, received_at, source_file, line_no FROM parsed WHERE reason IS NULL
),
merged AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, is_line DESC, received_at DESC,
                             source_file DESC, line_no DESC) = 1
)
SELECT m.item_id, count(*) AS n, avg(m.rating) AS mean_rating,
       bool_or(r.user_id IS NULL OR r.rating <> m.rating OR r.epoch_s <> m.epoch_s) AS changed
FROM merged m LEFT JOIN r USING (user_id, item_id) GROUP BY m.item_id
