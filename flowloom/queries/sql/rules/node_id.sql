-- The id of the address "ip".
('0x' || substr(md5(ip), 1, 15))::BIGINT
