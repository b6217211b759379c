-- Catalogue codes fitted on the catalogue alone.
WITH codes AS (
    SELECT song_id,
           CAST(row_number() OVER (ORDER BY count(*) DESC, song_id) - 1 AS INTEGER) AS newsongid
    FROM song_catalogue GROUP BY song_id)
SELECT c.mid, c.song_id, k.newsongid FROM song_catalogue c JOIN codes k USING (song_id)
