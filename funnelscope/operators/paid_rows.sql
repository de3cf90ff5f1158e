-- Feed rows that carry ad spend.
SELECT * FROM funnel_weeks WHERE ad_spend > 0
