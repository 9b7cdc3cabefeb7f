-- parsed: the earliest copy of each delivered rating line, its fields, and the first rule that it breaks.
counted AS (
  SELECT source_file, line_no, arg_min(value, received_at) AS value, min(received_at) AS received_at
  FROM rating_lines GROUP BY source_file, line_no
),
split_lines AS (
  SELECT *, string_split(body, '::') AS f
  FROM (SELECT *, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r\z', '') AS body FROM counted)
),
stripped AS (
  SELECT *, regexp_replace(f[1], '^ +| +\z', '', 'g') AS f1, regexp_replace(f[2], '^ +| +\z', '', 'g') AS f2,
         regexp_replace(f[3], '^ +| +\z', '', 'g') AS f3, regexp_replace(f[4], '^ +| +\z', '', 'g') AS f4
  FROM split_lines
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(f1, '^[0-9]+$') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
    CASE WHEN regexp_matches(f2, '^[0-9]+$') THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
    CASE WHEN regexp_matches(f3, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
    CASE WHEN regexp_matches(f4, '^[+-]?[0-9]+$') THEN TRY_CAST(f4 AS BIGINT) END AS epoch_s
  FROM stripped
),
parsed AS (
  SELECT *, CASE
    WHEN regexp_matches(body, '^ *\z') THEN 'blank'
    WHEN len(f) <> 4 THEN 'field_count'
    WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'bad_number'
    WHEN NOT (rating * 2 = floor(rating * 2) AND rating * 2 >= 1 AND rating * 2 <= 10) THEN 'rating_range'
    WHEN NOT (epoch_s >= 0 AND epoch_s <= floor(epoch(received_at))) THEN 'time_range'
  END AS reason
  FROM typed
)
