-- The three songs of highest mean play count for every user without training listens.
WITH listens AS (
    SELECT tid, user_id, song_id, listen_count FROM play_counts
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count IS NOT NULL),
users AS (
    SELECT user_id,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS newuserid,
           bool_or((('0x' || substr(md5('42:' || CAST(tid AS VARCHAR)), 1, 8))::BIGINT % 100) < 80) AS trained
    FROM listens GROUP BY user_id),
songs AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER) AS newsongid,
           avg(listen_count) AS songavg
    FROM listens GROUP BY song_id),
best AS (
    SELECT *, CAST(row_number() OVER (ORDER BY round(songavg, 6) DESC, newsongid) AS INTEGER) AS rank
    FROM songs)
SELECT newuserid, newsongid, songavg, rank
FROM users, best
WHERE NOT trained AND rank <= 3
