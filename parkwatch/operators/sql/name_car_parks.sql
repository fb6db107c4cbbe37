-- parking rows with their car park's display name
SELECT p.*, n.name FROM parking_history p LEFT JOIN car_park_names n ON n.car_park = p.car_park
