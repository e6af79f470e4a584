SELECT feed, seg_id, vessel_id FROM segment_info
WHERE feed <> 'ais' OR seg_id NOT IN (SELECT seg_id FROM segment_changes)
UNION ALL
SELECT 'ais', seg_id, vessel_id
FROM (SELECT DISTINCT ON (seg_id) * FROM segment_changes ORDER BY changed_at DESC, change_id DESC)
WHERE vessel_id IS NOT NULL
