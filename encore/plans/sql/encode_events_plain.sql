-- Stored events with all four fields as plain message values.
SELECT _id, CAST(CAST(newuserid AS BIGINT) AS VARCHAR) || ',' || CAST(CAST(newsongid AS BIGINT) AS VARCHAR) || ','
       || CAST(listen_count AS VARCHAR) || ',' || CAST(tid AS VARCHAR) AS value
FROM stored_events
WHERE newuserid IS NOT NULL AND newsongid IS NOT NULL AND listen_count IS NOT NULL AND tid IS NOT NULL
