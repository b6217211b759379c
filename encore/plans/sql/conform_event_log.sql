-- Stored event documents with codes as int.
SELECT _id, CAST(newuserid AS INTEGER) AS newuserid, CAST(newsongid AS INTEGER) AS newsongid,
       listen_count, tid
FROM stored_events
