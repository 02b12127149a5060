-- uses: graph_rank_iterations
SELECT page_key, title, rank FROM graph_rank_iterations WHERE iteration = 5
