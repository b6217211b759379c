-- Play-count rows that are not listens, by first missing field.
SELECT CASE WHEN user_id IS NULL THEN 'user_id' WHEN song_id IS NULL THEN 'song_id'
            ELSE 'listen_count' END AS reason,
       count(*) AS rows
FROM play_counts
WHERE user_id IS NULL OR song_id IS NULL OR listen_count IS NULL
GROUP BY 1
