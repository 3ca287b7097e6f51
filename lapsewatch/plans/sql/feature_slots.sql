SELECT (row_number() OVER (ORDER BY kind DESC, column_name, place) - 1)::INTEGER AS slot,
       slot_name, kind
FROM (SELECT 'numeric' AS kind, '' AS column_name, feature_no AS place, feature AS slot_name
      FROM $prune_correlated_features
      WHERE kept
      UNION ALL
      SELECT 'dummy', column_name, category_index, column_name || '=' || category
      FROM $dummy_categories)
