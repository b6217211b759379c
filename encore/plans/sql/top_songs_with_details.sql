-- The 100 most played songs with their first catalogue entry.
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
SELECT CAST(r.rank AS INTEGER) AS rank, r.song_id, r.plays, f.title, f.artist_name, f.year
FROM (SELECT song_id, plays, row_number() OVER (ORDER BY plays DESC, song_id) AS rank
      FROM (SELECT song_id, sum(listen_count) AS plays FROM listens GROUP BY song_id)) r
LEFT JOIN (SELECT song_id, arg_min(title, mid) AS title, arg_min(artist_name, mid) AS artist_name,
                  arg_min(year, mid) AS year
           FROM song_catalogue GROUP BY song_id) f USING (song_id)
WHERE r.rank <= 100
