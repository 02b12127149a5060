-- uses: distinct_links, link_rank_iterations
SELECT *, contribution / sum(contribution) OVER (PARTITION BY page) AS rank_share
FROM (SELECT dst AS page, src, rank / count(*) OVER (PARTITION BY src) AS contribution
      FROM distinct_links JOIN link_rank_iterations AS ranks ON ranks.page = src AND iteration = 4)
