-- uses: line_terms, stop_terms
WITH RECURSIVE placed AS (
    SELECT line_no, generate_subscripts(terms, 1) AS term_no, unnest(terms) AS term
    FROM (SELECT row_number() OVER () AS line_no, terms FROM line_terms WHERE vocabulary IS NULL)
), pairs AS (
    SELECT term, lead(term) OVER (PARTITION BY line_no ORDER BY term_no) AS follower
    FROM placed ANTI JOIN stop_terms USING (term)
), links AS MATERIALIZED (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS n_edges
    FROM (SELECT unnest([term, follower]) AS src, unnest([follower, term]) AS dst
          FROM pairs WHERE term <> follower)
), ranks(iteration, term, n_edges, rank) AS (
    SELECT DISTINCT 0, src, n_edges, 1::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, dst, count(*), 0.15 + 0.85 * sum(rank / links.n_edges)
    FROM ranks JOIN links ON src = term WHERE iteration < 5 GROUP BY iteration, dst
)
SELECT term, n_edges, rank FROM ranks WHERE iteration = 5
