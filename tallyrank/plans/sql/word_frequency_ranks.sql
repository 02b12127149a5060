-- uses: word_count
SELECT word, cnt, row_number() OVER so_far AS place, (sum(cnt) OVER so_far)::BIGINT AS running_cnt,
       sum(cnt) OVER so_far / sum(cnt) OVER () AS coverage
FROM word_count
WINDOW so_far AS (ORDER BY cnt DESC, word)
