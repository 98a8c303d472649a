SELECT * FROM homicide_rows JOIN point_areas USING (longitude, latitude)
