UNPIVOT (SELECT split_name, customer_id, region, street_id::VARCHAR AS street_id
         FROM $split_members)
ON region, street_id INTO NAME column_name VALUE category
