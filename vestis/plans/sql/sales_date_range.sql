-- over star_schema
SELECT * FROM date_range
