WITH m AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS day, account,
         CASE WHEN media IS NULL OR media = 'null' THEN [] ELSE CAST(json_extract_string(media, '$[*].type') AS VARCHAR[]) END AS types
  FROM headlines)
SELECT day, account, count(*) AS n_headlines,
       sum(CASE WHEN len(types) > 0 THEN 1 ELSE 0 END) AS n_with_media,
       sum(len(list_filter(types, lambda t: t = 'photo'))) AS n_photos,
       sum(len(list_filter(types, lambda t: t = 'video'))) AS n_videos
FROM m GROUP BY 1, 2
