WITH lines AS (
  SELECT file_path, line_no, account, landed_at, j AS value, json_extract_string(j, '$.date') AS date_text
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_lines)),
typed AS (
  SELECT *,
    CASE WHEN json_type(value, '$.date') = 'VARCHAR'
              AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
         THEN CASE WHEN regexp_matches(date_text, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(date_text AS TIMESTAMPTZ)
                   ELSE timezone('UTC', TRY_CAST(date_text AS TIMESTAMP)) END END AS ts
  FROM lines),
classified AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR json_type(value) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
      WHEN json_type(value, '$.id') IS NULL OR json_type(value, '$.id') = 'NULL' THEN 'missing_id'
      WHEN json_type(value, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract(value, '$.id') AS BIGINT) IS NULL THEN 'bad_id'
      WHEN json_type(value, '$.date') IS NULL OR json_type(value, '$.date') = 'NULL' THEN 'missing_date'
      WHEN ts IS NULL THEN 'bad_date'
      WHEN json_type(value, '$.url') IS DISTINCT FROM 'VARCHAR' THEN 'missing_url'
      WHEN (json_type(value, '$.replyCount') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(value, '$.replyCount') <> 'NULL' AND TRY_CAST(json_extract(value, '$.replyCount') AS BIGINT) IS NULL))
        OR (json_type(value, '$.retweetCount') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(value, '$.retweetCount') <> 'NULL' AND TRY_CAST(json_extract(value, '$.retweetCount') AS BIGINT) IS NULL))
        OR (json_type(value, '$.likeCount') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(value, '$.likeCount') <> 'NULL' AND TRY_CAST(json_extract(value, '$.likeCount') AS BIGINT) IS NULL))
        OR (json_type(value, '$.quoteCount') NOT IN ('NULL', 'BIGINT', 'UBIGINT') OR (json_type(value, '$.quoteCount') <> 'NULL' AND TRY_CAST(json_extract(value, '$.quoteCount') AS BIGINT) IS NULL)) THEN 'bad_counter'
    END AS reason
  FROM typed),
posts AS (
  SELECT account, file_path, line_no, landed_at,
         CAST(json_extract(value, '$.id') AS BIGINT) AS id,
         TRY_CAST(json_extract_string(value, '$.conversationId') AS BIGINT) AS conversation_id,
         json_extract_string(value, '$.url') AS url,
         ts AS date,
         json_extract_string(value, '$.renderedContent') AS text,
         TRY_CAST(json_extract(value, '$.tcooutlinks') AS VARCHAR[]) AS links,
         CASE WHEN json_type(value, '$.media') IS NULL OR json_type(value, '$.media') = 'NULL' THEN NULL
              ELSE CAST(json_extract(value, '$.media') AS VARCHAR) END AS media,
         CASE WHEN json_type(value, '$.replyCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.replyCount') AS BIGINT) END AS reply_count,
         CASE WHEN json_type(value, '$.retweetCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.retweetCount') AS BIGINT) END AS retweet_count,
         CASE WHEN json_type(value, '$.likeCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.likeCount') AS BIGINT) END AS like_count,
         CASE WHEN json_type(value, '$.quoteCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.quoteCount') AS BIGINT) END AS quote_count
  FROM classified WHERE reason IS NULL)
SELECT 'null_required' AS rule, 'id' AS "column", id FROM posts WHERE id IS NULL
UNION ALL SELECT 'null_required', 'account', id FROM posts WHERE account IS NULL
UNION ALL SELECT 'null_required', 'url', id FROM posts WHERE url IS NULL
UNION ALL SELECT 'null_required', 'date', id FROM posts WHERE date IS NULL
UNION ALL SELECT 'duplicate_key', 'id', id FROM posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT DISTINCT 'stored_key', 'id', id FROM posts WHERE id IN (SELECT id FROM headlines)
UNION ALL SELECT 'int_overflow', 'replies', id FROM posts WHERE reply_count NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'int_overflow', 'retweets', id FROM posts WHERE retweet_count NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'int_overflow', 'likes', id FROM posts WHERE like_count NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT 'int_overflow', 'quotes', id FROM posts WHERE quote_count NOT BETWEEN -2147483648 AND 2147483647
