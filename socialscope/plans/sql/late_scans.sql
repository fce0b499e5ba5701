-- Member scans that arrived after a newer scan of the same group had arrived.
WITH scans AS (SELECT scope_id, scan_ts, min(landed_at) AS arrival FROM member_pages GROUP BY ALL)
SELECT s.scope_id, s.scan_ts, s.arrival, max(o.scan_ts) AS newer_scan_ts
FROM scans s JOIN scans o ON o.scope_id = s.scope_id AND o.arrival < s.arrival AND o.scan_ts > s.scan_ts
GROUP BY ALL
