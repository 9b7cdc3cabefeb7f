WITH vals AS (SELECT log10(count(*)) AS x FROM development GROUP BY user_id),
p0 AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 19 AS w FROM vals),
p AS (SELECT *, CASE WHEN w > 0 THEN w / 2 + floor((lo - w / 2) / w) * w END AS origin FROM p0),
p2 AS (SELECT *, CASE WHEN w > 0 THEN greatest(1, ceil((hi - origin) / w - 1e-8)) ELSE 1 END AS last FROM p),
bins AS (SELECT lo, w, origin, unnest(range(1, CAST(last AS BIGINT) + 1)) AS bin FROM p2),
vb AS (SELECT CASE WHEN p.w > 0 THEN greatest(1, ceil((v.x - p.origin) / p.w - 1e-8)) ELSE 1 END AS bin
       FROM vals v CROSS JOIN p)
SELECT CAST(b.bin AS INTEGER) AS bin,
       CASE WHEN b.w > 0 THEN b.origin + (b.bin - 1) * b.w ELSE b.lo END AS lo,
       CASE WHEN b.w > 0 THEN b.origin + b.bin * b.w ELSE b.lo END AS hi,
       count(vb.bin) AS n
FROM bins b LEFT JOIN vb ON b.bin = vb.bin
GROUP BY b.bin, b.w, b.origin, b.lo
