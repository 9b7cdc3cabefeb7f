SELECT title, count(*) AS n_items, list_sort(list(item_id)) AS item_ids
FROM titles GROUP BY title HAVING count(*) > 1
