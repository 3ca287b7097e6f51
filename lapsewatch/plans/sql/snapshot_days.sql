SELECT * FROM (VALUES ('train', DATE '2018-02-02'), ('validation', DATE '2018-08-02'))
    AS days(split_name, as_of)
