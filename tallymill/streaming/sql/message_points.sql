-- The messages that start with two finite numbers.
SELECT *
FROM (SELECT shard, msg_offset, sent_at,
             TRY_CAST(split_part(text, ' ', 1) AS DOUBLE) AS x,
             TRY_CAST(split_part(text, ' ', 2) AS DOUBLE) AS y
      FROM (SELECT *, try(decode(payload)) AS text FROM xy_messages)
      WHERE regexp_matches(text, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?( |$)){2}'))
WHERE isfinite(x) AND isfinite(y)
