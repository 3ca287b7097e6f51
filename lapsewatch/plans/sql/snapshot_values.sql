UNPIVOT (SELECT split_name, customer_id,
                COLUMNS(* EXCLUDE (split_name, customer_id, region, street_id, first_start,
                                   last_end, first_complaint, last_complaint))::DOUBLE
         FROM $labelled_snapshots)
ON COLUMNS(* EXCLUDE (split_name, customer_id)) INTO NAME feature VALUE value
