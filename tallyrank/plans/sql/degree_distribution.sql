-- uses: build_page_graph
SELECT direction, degree, count(*) AS n_pages,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS n_at_least
FROM (SELECT unnest(['in', 'out']) AS direction, unnest([in_edges, out_edges]) AS degree
      FROM build_page_graph)
GROUP BY direction, degree
