-- Each order event once, with the position of its status in the lifecycle.
SELECT DISTINCT *,
       list_position(['placed', 'confirmed', 'packed', 'shipped', 'delivered', 'returned', 'cancelled'], status)
           AS stage
FROM order_events WHERE stage IS NOT NULL
