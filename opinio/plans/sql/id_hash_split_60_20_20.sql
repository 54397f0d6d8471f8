-- 60/20/20 split by the seeded MD5 bucket of the review id.
WITH ids AS (SELECT DISTINCT review_id FROM reviews),
     b AS (SELECT review_id,
                  CAST(('0x' || substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS BIGINT) AS bucket
           FROM ids)
SELECT review_id, bucket,
       CASE WHEN bucket < 6000 THEN 'train' WHEN bucket < 8000 THEN 'val' ELSE 'test' END AS split FROM b
