SELECT medallion, pickup_cell AS area FROM located_messages WHERE pickup_cell IS NOT NULL
