-- Records and plays per repaired listener and song id, each exported record once.
WITH records AS (SELECT DISTINCT * FROM play_counts),
repaired AS (
    SELECT translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_id,
           translate(trim(song_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS song_id,
           listen_count
    FROM records)
SELECT user_id, song_id, count(*) AS records, sum(listen_count) AS plays FROM repaired
WHERE regexp_full_match(user_id, '[0-9a-f]{40}') AND regexp_full_match(song_id, 'SO[A-Z0-9]{16}')
  AND listen_count > 0 AND isfinite(listen_count)
GROUP BY user_id, song_id
