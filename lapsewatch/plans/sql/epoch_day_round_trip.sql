SELECT complaint_id,
       floor(epoch(complaint_date)) / 86400 AS complaint_day,
       (loaded_on - DATE '1970-01-01')::DOUBLE AS loaded_day,
       date_trunc('second', complaint_date) AS restored_date
FROM complaints
