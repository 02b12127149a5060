-- uses: distinct_links
SELECT src, part_no, list(dst ORDER BY dst) AS dsts, out_degree
FROM (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) + 999) // 1000 AS part_no,
             count(*) OVER (PARTITION BY src) AS out_degree
      FROM distinct_links)
GROUP BY ALL
