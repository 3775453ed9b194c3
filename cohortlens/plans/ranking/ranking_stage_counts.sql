SELECT 'members' AS stage, count(*) AS n FROM listed_members
UNION ALL SELECT 'rows', count(*) FROM expression_rows
UNION ALL SELECT 'cells', count(*) FROM stored_cells
UNION ALL SELECT 'arm_cells', count(arm) FROM stored_cells
UNION ALL SELECT 'joined', count(arm) FROM member_cells
UNION ALL SELECT 'scores', count(*) FROM arm_scores
UNION ALL SELECT 'clusters', count(DISTINCT cluster_id) FROM arm_scores
