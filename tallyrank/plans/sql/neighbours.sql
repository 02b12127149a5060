-- uses: simple_edges
SELECT src, dst FROM simple_edges UNION SELECT dst, src FROM simple_edges
