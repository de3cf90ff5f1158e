-- Funnels, advertisers and flags per (rule, week) across all funnels.
WITH t AS (
    SELECT funnel_id, week,
           CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DOUBLE) AS ad_spend,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases
    FROM funnel_weeks GROUP BY funnel_id, week
), w AS (
    SELECT *, CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr,
              CASE WHEN ad_spend <> 0 THEN revenue / ad_spend END AS roas
    FROM t
), l AS (
    SELECT *, lag(revenue) OVER (PARTITION BY funnel_id ORDER BY week) AS p_rev,
              lag(cvr) OVER (PARTITION BY funnel_id ORDER BY week) AS p_cvr
    FROM w
), wk AS (
    SELECT funnel_id, week, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors
    FROM funnel_weeks WHERE channel = 'Social' GROUP BY funnel_id, week
), e AS (
    SELECT funnel_id, count(*) AS n, arg_min(visitors, week) AS f, arg_max(visitors, week) AS la
    FROM wk GROUP BY funnel_id
), flags AS (
    SELECT funnel_id, 'revenue_drop' AS rule, week FROM l WHERE p_rev <> 0 AND revenue / p_rev - 1 < -0.15
    UNION ALL SELECT funnel_id, 'cvr_drop', week FROM l WHERE p_cvr <> 0 AND cvr / p_cvr - 1 < -0.10
    UNION ALL SELECT funnel_id, 'roas_floor', week FROM w WHERE roas < 2
    UNION ALL SELECT funnel_id, 'traffic_collapse', CAST(NULL AS DATE) FROM e WHERE n >= 2 AND la * 5 < f * 4
), owners AS (SELECT DISTINCT funnel_id, account_id FROM funnel_weeks),
counts AS (
    SELECT rule, week, CAST(count(DISTINCT funnel_id) AS BIGINT) AS n_funnels, CAST(count(*) AS BIGINT) AS n_flags
    FROM flags GROUP BY rule, week
), accts AS (
    SELECT rule, week, CAST(count(DISTINCT o.account_id) AS BIGINT) AS n_accounts
    FROM flags f JOIN owners o ON o.funnel_id = f.funnel_id GROUP BY rule, week
)
SELECT c.rule, c.week, n_funnels, coalesce(n_accounts, 0) AS n_accounts, n_flags
FROM counts c LEFT JOIN accts a ON a.rule = c.rule AND a.week IS NOT DISTINCT FROM c.week
