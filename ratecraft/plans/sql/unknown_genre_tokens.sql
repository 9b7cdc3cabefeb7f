SELECT token, count(*) AS n_items FROM (
  SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS token FROM titles WHERE genres IS NOT NULL)
WHERE token NOT IN (SELECT token FROM genre_vocab)
GROUP BY token
