SELECT entry_id,
       (SELECT coalesce(max(shipment_id), 0) FROM shop_shipments)
           + row_number() OVER (ORDER BY entry_id) AS shipment_id,
       * EXCLUDE (entry_id)
FROM accepted_notices
