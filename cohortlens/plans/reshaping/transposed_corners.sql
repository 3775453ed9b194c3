SELECT matrix, pos, slot::INT AS slot, item, tag
FROM export_items
WHERE slot <= 9 AND pos <= CASE matrix WHEN 'tagged' THEN 5 ELSE 2 END
