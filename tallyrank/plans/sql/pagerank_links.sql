-- uses: link_rank_iterations
SELECT page, rank FROM link_rank_iterations WHERE iteration = 5
