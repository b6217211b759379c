-- Catalogue entries with the shared listens song code.
WITH listens AS (
    SELECT tid, user_id, song_id, listen_count FROM play_counts
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count IS NOT NULL),
users AS (
    SELECT user_id,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS INTEGER) AS newuserid,
           count(*) AS listens, sum(listen_count) AS plays
    FROM listens GROUP BY user_id),
songs AS (
    SELECT song_id,
           CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER) AS newsongid,
           count(*) AS listens, sum(listen_count) AS plays
    FROM listens GROUP BY song_id),
coded AS (
    SELECT l.tid, l.user_id, l.song_id, l.listen_count, u.newuserid, s.newsongid
    FROM listens l JOIN users u USING (user_id) JOIN songs s USING (song_id)),
mean AS (SELECT avg(listen_count) AS mu FROM listens)
SELECT c.mid, c.song_id, c.title, c.release, c.artist_name, c.year, s.newsongid
FROM song_catalogue c LEFT JOIN songs s USING (song_id)
