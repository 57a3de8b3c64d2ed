-- One row per casualty and matching accident and vehicle; received_at is the casualty's.
SELECT a.* EXCLUDE (received_at),
       v.* EXCLUDE (accident_index, received_at),
       c.* EXCLUDE (accident_index, vehicle_reference)
FROM accidents a
JOIN vehicles v ON v.accident_index = a.accident_index
JOIN casualties c ON c.accident_index = v.accident_index AND c.vehicle_reference = v.vehicle_reference
