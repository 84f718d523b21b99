SELECT DISTINCT resultid AS result_id, qualifyid AS qualify_id, raceid AS race_id, driverid AS driver_id,
       q.position AS qualifying_position, grid, positionorder AS finish_position,
       if(grid > 0, grid - q.position, NULL) AS grid_drop, q.position - positionorder AS places_gained
FROM results JOIN qualifying q USING (raceid, driverid)
