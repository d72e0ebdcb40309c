-- over star_schema
SELECT count(campaign_key) AS lines_with_campaign, count(*) AS all_lines, CAST(count(campaign_key) AS DOUBLE) / nullif(count(*), 0) AS coverage_rate FROM fact_sales
