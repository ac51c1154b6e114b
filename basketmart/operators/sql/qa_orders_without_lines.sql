SELECT h.order_id, h.user_id, h.order_number FROM headers h
WHERE NOT EXISTS (SELECT 1 FROM basket_lines l WHERE l.order_id = h.order_id)
