SELECT message_id, publish_time, try(decode(payload)) AS message FROM review_messages
