-- Channel list with both fields stripped of white space (empty becomes NULL), case kept.
WITH t AS (
  SELECT nullif(trim(channel, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160)), '') AS channel,
         nullif(trim(description, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160)), '') AS description
  FROM store_channels)
SELECT channel, description, channel IS NOT NULL AS is_valid,
       CASE WHEN channel IS NULL THEN 'missing channel' ELSE '' END AS validation_errors
FROM t
