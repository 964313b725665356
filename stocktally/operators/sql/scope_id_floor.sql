-- Lots strictly above the id floor.
SELECT * FROM deliveries WHERE delivery_id > {min_delivery_id}
