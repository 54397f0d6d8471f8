-- Per product, the day that divides its rated reviews most unevenly into positive and negative, and the terms that rose with it.
WITH cur AS (SELECT review_id, asin, reviewText AS t, CAST(floor(unixReviewTime / 86400) AS INTEGER) AS d, isnan(overall) OR overall >= 4 AS pos, overall,
                    row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn FROM reviews),
     r AS (SELECT * FROM cur WHERE rn = 1 AND overall IS NOT NULL),
     total AS (SELECT asin, count(*) AS n, count(*) FILTER (WHERE pos) AS kk FROM r GROUP BY asin),
     cuts AS (SELECT c.asin, c.d, total.n, total.kk, count(b.review_id) AS m, count(b.review_id) FILTER (WHERE b.pos) AS k
              FROM (SELECT DISTINCT asin, d FROM r) c JOIN total USING (asin) LEFT JOIN r b ON b.asin = c.asin AND b.d < c.d
              GROUP BY c.asin, c.d, total.n, total.kk),
     best AS (SELECT *, abs(k * n - kk * m) AS dev FROM cuts WHERE abs(k * n - kk * m) > 0
              QUALIFY row_number() OVER (PARTITION BY asin ORDER BY abs(k * n - kk * m) DESC, d) = 1),
     terms AS (SELECT DISTINCT review_id, asin, d, unnest(regexp_extract_all(lower(coalesce(t, '')), '[a-z0-9_]+')) AS term FROM r),
     rises AS (SELECT asin, term, count(*) FILTER (WHERE terms.d >= best.d) * m - count(*) FILTER (WHERE terms.d < best.d) * (n - m) AS rise
               FROM terms JOIN best USING (asin) WHERE term NOT IN ({STOP_WORDS}) GROUP BY asin, term, m, n),
     top AS (SELECT asin, list(term ORDER BY rise DESC, term)[:5] AS terms FROM rises WHERE rise > 0 GROUP BY asin)
SELECT asin, DATE '1970-01-01' + best.d AS changed_on, m AS n_before, n - m AS n_after, k::DOUBLE / m AS share_before,
       (kk - k)::DOUBLE / (n - m) AS share_after, dev / sqrt(n::DOUBLE * kk * (n - kk)) AS strength, coalesce(terms, []) AS terms
FROM best LEFT JOIN top USING (asin)
