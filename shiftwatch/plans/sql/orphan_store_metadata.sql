-- Stores with zone or hours rows that never sent a poll.
WITH ids AS (SELECT store_id FROM store_zones UNION SELECT store_id FROM store_hours)
SELECT i.store_id,
       EXISTS (SELECT 1 FROM store_zones z WHERE z.store_id = i.store_id) AS in_zones,
       EXISTS (SELECT 1 FROM store_hours h WHERE h.store_id = i.store_id) AS in_hours
FROM ids i
WHERE i.store_id NOT IN (SELECT store_id FROM store_polls)
