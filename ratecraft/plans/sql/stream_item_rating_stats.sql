WITH newest AS (
  SELECT item_id, rating FROM parsed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, received_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM newest GROUP BY item_id
