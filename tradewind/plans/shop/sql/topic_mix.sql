-- Each topic's messages, share and average rate.
SELECT topic, string_split(topic, '.')[-1] AS short_name, count(*) AS messages,
       100 * count(*) / sum(count(*)) OVER () AS share_pct,
       coalesce(count(*) / (SELECT nullif(epoch_us(max(appended_at)) - epoch_us(min(appended_at)), 0) / 1e6
                            FROM topic_messages), 0) AS messages_per_second
FROM topic_messages GROUP BY topic
