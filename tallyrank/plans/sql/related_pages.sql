-- uses: simple_edges
SELECT a.dst AS page_key,
       (row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst))::INT AS place,
       b.dst AS related_key, count(*) AS n_shared
FROM simple_edges AS a JOIN simple_edges AS b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2
QUALIFY place <= 10
