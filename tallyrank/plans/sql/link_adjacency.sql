-- uses: distinct_links
SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree FROM distinct_links GROUP BY src
