SELECT t.item_id, count(*) AS n, avg(t.rating - mu) AS b_item_raw,
       sum(t.rating - mu) / (count(*) + best.lam) AS b_item_reg,
       avg(t.rating - mu) - sum(t.rating - mu) / (count(*) + best.lam) AS shrink
FROM train t CROSS JOIN mu CROSS JOIN (SELECT b.lam FROM (SELECT 1 AS one) o LEFT JOIN best b ON true) best
GROUP BY t.item_id, best.lam
