-- uses: line_terms
SELECT DISTINCT unnest(terms) AS term FROM line_terms WHERE vocabulary = 'stopwords'
