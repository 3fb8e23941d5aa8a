WITH cleaned AS (
  SELECT lang,
         trim(regexp_replace(lower(regexp_replace(regexp_replace(text, 'https?://\S*', '', 'g'),
                                                  '[^\p{L}\p{N}\s]+', ' ', 'g')), '\s+', ' ', 'g')) AS c
  FROM documents
),
words AS (SELECT lang, CASE WHEN c IS NULL OR c = '' THEN [] ELSE string_split(c, ' ') END AS w FROM cleaned),
grams AS (
  SELECT lang, unnest([w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS ngram FROM words WHERE len(w) >= 2
),
counts AS (SELECT lang, ngram, count(*) AS "count" FROM grams GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY "count" DESC, ngram) AS rank FROM counts)
SELECT lang, CAST(rank AS INTEGER) AS rank, ngram, "count" FROM ranked WHERE rank <= 20
