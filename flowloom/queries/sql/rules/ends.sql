-- Each row of "flows" from its source and from its destination.
SELECT *, src_ip AS ip, dst_ip AS peer, true AS sent FROM flows
UNION ALL SELECT *, dst_ip, src_ip, false FROM flows
