-- uses: link_rank_iterations
SELECT iteration::INT AS iteration, count(page) AS n_ranked, coalesce(sum(rank), 0) AS total_rank
FROM range(1, 6) AS numbers(iteration) LEFT JOIN link_rank_iterations USING (iteration)
GROUP BY ALL
