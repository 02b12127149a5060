-- uses: edges
SELECT DISTINCT src, dst FROM edges WHERE src <> dst
