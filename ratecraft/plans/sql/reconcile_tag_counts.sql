WITH totals AS (
  UNPIVOT (SELECT
      coalesce(sum(noGenre), 0) AS noGenre, coalesce(sum(Action), 0) AS Action,
      coalesce(sum(Adventure), 0) AS Adventure, coalesce(sum(Animation), 0) AS Animation,
      coalesce(sum(Children), 0) AS Children, coalesce(sum(Comedy), 0) AS Comedy,
      coalesce(sum(Crime), 0) AS Crime, coalesce(sum(Documentary), 0) AS Documentary,
      coalesce(sum(Drama), 0) AS Drama, coalesce(sum(Fantasy), 0) AS Fantasy,
      coalesce(sum(FilmNoir), 0) AS FilmNoir, coalesce(sum(Horror), 0) AS Horror,
      coalesce(sum(IMAX), 0) AS IMAX, coalesce(sum(Musical), 0) AS Musical,
      coalesce(sum(Mystery), 0) AS Mystery, coalesce(sum(Romance), 0) AS Romance,
      coalesce(sum(SciFi), 0) AS SciFi, coalesce(sum(Thriller), 0) AS Thriller,
      coalesce(sum(War), 0) AS War, coalesce(sum(Western), 0) AS Western
    FROM development)
  ON COLUMNS(*) INTO NAME flag_name VALUE flag_total
),
flags AS (SELECT v.token, v.flag_name, CAST(t.flag_total AS BIGINT) AS flag_total
          FROM genre_vocab v JOIN totals t USING (flag_name)),
tokens AS (
  SELECT tag AS token, count(*) AS n FROM (
    SELECT unnest(CASE WHEN genres IS NULL THEN [NULL] ELSE string_split(genres, '|') END) AS tag
    FROM development)
  GROUP BY tag
)
SELECT coalesce(flags.token, tokens.token) AS token, flags.flag_name, flags.flag_total, tokens.n,
       flags.flag_total = tokens.n AS matches
FROM flags FULL OUTER JOIN tokens ON flags.token = tokens.token
