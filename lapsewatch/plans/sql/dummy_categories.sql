SELECT *
FROM $category_indexes
QUALIFY category_index < max(category_index) OVER (PARTITION BY column_name)
