-- 60/20/20 split by the seeded MD5 bucket of the text as stored (null as '').
WITH cur AS (SELECT review_id, reviewText, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
             FROM reviews),
     b AS (SELECT review_id,
                  CAST(('0x' || substr(md5('42:' || coalesce(reviewText, '')), 1, 8))::BIGINT % 10000 AS BIGINT) AS bucket
           FROM cur WHERE rn = 1)
SELECT review_id, bucket,
       CASE WHEN bucket < 6000 THEN 'train' WHEN bucket < 8000 THEN 'val' ELSE 'test' END AS split FROM b
