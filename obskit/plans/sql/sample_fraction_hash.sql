-- Rows whose seeded md5 hash of row_id, as a fraction of 2^32, is below 0.10.
SELECT * FROM feature_rows WHERE (('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT) / 4294967296.0 < 0.10
