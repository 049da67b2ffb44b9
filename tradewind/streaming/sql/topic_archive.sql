-- The messages and offsets of each partition, as a first run archives them.
SELECT topic, partition_no, count(*) AS new_messages, min(offset_no) AS first_offset, max(offset_no) + 1 AS next_offset
FROM topic_messages GROUP BY topic, partition_no
