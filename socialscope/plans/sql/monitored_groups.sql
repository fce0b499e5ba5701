-- Enabled groups of the monitor list.
SELECT group_id FROM monitor_groups WHERE is_members_scan_enabled = 1
