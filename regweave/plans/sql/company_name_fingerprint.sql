-- MD5 keys of every company row's scrubbed name.
WITH n AS (SELECT id, name, md5(coalesce(translate(name, '\''"', ''), 'none')) AS h FROM company)
SELECT id, name, h AS md5_32, substr(h, 9, 16) AS md5_16, to_base64(unhex(h)) AS md5_b64 FROM n
