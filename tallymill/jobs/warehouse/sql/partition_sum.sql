-- The purchases' count, total and a checksum of their ids.
SELECT count(*) AS n_rows, sum(amount)::DECIMAL(17, 2) AS total_amount,
       (sum(('0x' || left(md5(purchid), 8))::BIGINT) % 4294967296)::BIGINT AS id_checksum
FROM purchases
