-- Each point with the block groups that strictly contain it.
SELECT longitude, latitude, geo_id FROM point_placements WHERE NOT on_ring AND crossings % 2 = 1
