-- One row per readable shape.
SELECT geo_id, min(x1) AS xmin, min(y1) AS ymin, max(x1) AS xmax, max(y1) AS ymax FROM shape_edges GROUP BY geo_id
