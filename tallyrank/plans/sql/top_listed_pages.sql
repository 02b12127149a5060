-- uses: top_pages_per_list
SELECT place, title, rank FROM top_pages_per_list WHERE list_name = 'universities'
