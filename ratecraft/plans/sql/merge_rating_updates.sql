WITH candidates AS (
  SELECT user_id, item_id, rating, epoch_s, 'snapshot' AS origin, NULL AS received_at, NULL AS source_file, NULL AS line_no FROM r
  UNION ALL
  SELECT user_id, item_id, rating, epoch_s, 'line', received_at, source_file, line_no FROM parsed WHERE reason IS NULL
)
SELECT user_id, item_id, rating, epoch_s, origin FROM candidates
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, origin = 'line' DESC, received_at DESC,
                           source_file DESC, line_no DESC) = 1
