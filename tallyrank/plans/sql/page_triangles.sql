-- uses: pages, neighbours
WITH triangles AS (
    SELECT unnest([ab.src, ab.dst, bc.dst]) AS corner
    FROM neighbours AS ab
    JOIN neighbours AS bc ON bc.src = ab.dst
    JOIN neighbours AS ac ON ac.src = ab.src AND ac.dst = bc.dst
    WHERE ab.src < ab.dst AND bc.src < bc.dst
)
SELECT *, CASE WHEN n_neighbours < 2 THEN 0
               ELSE 2 * n_triangles / (n_neighbours * (n_neighbours - 1)) END AS clustering
FROM (SELECT page_key, (SELECT count(*) FROM neighbours WHERE src = page_key) AS n_neighbours,
             (SELECT count(*) FROM triangles WHERE corner = page_key) AS n_triangles
      FROM pages)
