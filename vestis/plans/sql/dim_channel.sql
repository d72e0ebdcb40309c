-- over star_schema
SELECT * FROM dim_channel
