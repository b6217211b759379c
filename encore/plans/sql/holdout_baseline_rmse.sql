-- Held-out RMSE of the global baseline learnt from training listens.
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
mean AS (SELECT avg(listen_count) AS mu FROM listens),
split AS (
    SELECT *, (('0x' || substr(md5('42:' || CAST(tid AS VARCHAR)), 1, 8))::BIGINT % 100) < 80 AS is_training
    FROM coded),
train AS (SELECT * FROM split WHERE is_training),
test AS (SELECT * FROM split WHERE NOT is_training),
sm AS (SELECT newsongid, avg(listen_count) AS songavg FROM train GROUP BY newsongid),
um AS (SELECT newuserid, avg(listen_count) AS useravg FROM train GROUP BY newuserid),
scored AS (
    SELECT t.listen_count, sm.songavg + um.useravg - (SELECT avg(listen_count) FROM train) AS baseline
    FROM test t LEFT JOIN sm USING (newsongid) LEFT JOIN um USING (newuserid))
SELECT sqrt(avg(pow(baseline - listen_count, 2))) AS rmse,
       count(baseline) AS scored_rows, count(*) AS test_rows
FROM scored
