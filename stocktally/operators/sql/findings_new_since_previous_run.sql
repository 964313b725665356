-- Finding identities present in exactly one of tonight's and last night's runs.
WITH tonight AS ({tonight}), last_night AS ({last_night})
SELECT 'new' AS status, t.check_id, t.entity_id, t.parent_id, t.product_code, t.ref_date FROM tonight t
WHERE NOT EXISTS (SELECT 1 FROM last_night l WHERE l.check_id = t.check_id AND l.entity_id = t.entity_id
                  AND l.parent_id IS NOT DISTINCT FROM t.parent_id)
UNION ALL
SELECT 'resolved', l.check_id, l.entity_id, l.parent_id, l.product_code, l.ref_date FROM last_night l
WHERE NOT EXISTS (SELECT 1 FROM tonight t WHERE l.check_id = t.check_id AND l.entity_id = t.entity_id
                  AND l.parent_id IS NOT DISTINCT FROM t.parent_id)
