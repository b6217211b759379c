-- Songs, listeners, listens, plays and most played song of every artist.
WITH listens AS (
    SELECT user_id, song_id, listen_count FROM play_counts
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND listen_count IS NOT NULL),
entries AS (
    SELECT song_id, artist_name FROM song_catalogue
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY mid) = 1),
credited AS (SELECT l.*, e.artist_name FROM listens l LEFT JOIN entries e USING (song_id)),
top AS (
    SELECT artist_name, song_id FROM credited GROUP BY artist_name, song_id
    QUALIFY row_number() OVER (PARTITION BY artist_name
                               ORDER BY round(sum(listen_count), 6) DESC, song_id) = 1)
SELECT c.artist_name, count(DISTINCT c.song_id) AS songs, count(DISTINCT c.user_id) AS listeners,
       count(*) AS listens, sum(c.listen_count) AS plays, any_value(t.song_id) AS top_song_id
FROM credited c JOIN top t ON c.artist_name IS NOT DISTINCT FROM t.artist_name
GROUP BY c.artist_name
