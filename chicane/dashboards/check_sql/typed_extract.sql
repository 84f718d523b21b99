SELECT * REPLACE (points::DOUBLE AS points) FROM flat_view
