-- uses: apply_decisions mappings_in_force types_in_force
SELECT * EXCLUDE (decided_at)
FROM (SELECT topic, club_id, session_name, coalesce(approved_value, '__SKIP__') AS lookup_value,
             decision_id, decided_at
      FROM apply_decisions
      WHERE (topic = 'name' AND outcome <> 'pending')
         OR (topic = 'category' AND outcome IN ('accepted', 'overridden'))
      UNION ALL
      SELECT 'name', *, NULL, NULL FROM mappings_in_force
      UNION ALL
      SELECT 'category', *, NULL, NULL FROM types_in_force)
QUALIFY row_number() OVER (PARTITION BY topic, club_id, session_name
                           ORDER BY decided_at DESC NULLS LAST, decision_id DESC) = 1
