-- For every message, whether each consumer accepts it; null where the consumer ignores its topic.
SELECT *, time_bucket(INTERVAL 10 SECOND, appended_at) AS window_start,
       CASE topic WHEN 'shop.user.behavior' THEN action || product_id || category || device || country IS NOT NULL
                  WHEN 'shop.orders' THEN status IS NOT NULL AND order_total IS NOT NULL END AS analytics,
       CASE topic WHEN 'shop.orders' THEN status || quantity || product_id || category || warehouse_id IS NOT NULL END
           AS inventory,
       CASE WHEN topic = 'shop.payments' AND status IN ('initiated', 'success')
                THEN user_id || payment_id || order_id || amount || account_age_days IS NOT NULL
            WHEN topic IN ('shop.payments', 'shop.orders') THEN status IS NOT NULL END AS fraud
FROM {{decoded_messages}}
