-- Period totals per advertiser across all its funnels.
WITH t AS (
    SELECT account_id, CAST(count(DISTINCT funnel_id) AS BIGINT) AS n_funnels,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks GROUP BY account_id
)
SELECT t.account_id, a.account_name, n_funnels, revenue, visitors, purchases, ad_spend,
       CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr,
       CASE WHEN ad_spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) ELSE 0.0 END AS blended_roas
FROM t LEFT JOIN accounts a ON a.account_id = t.account_id
