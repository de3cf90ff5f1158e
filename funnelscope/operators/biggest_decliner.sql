-- The channel with the smallest ROAS change per funnel; ties to the smallest label.
WITH wk AS (SELECT DISTINCT funnel_id, week FROM funnel_weeks),
r AS (
    SELECT funnel_id, week,
           row_number() OVER (PARTITION BY funnel_id ORDER BY week) AS a,
           row_number() OVER (PARTITION BY funnel_id ORDER BY week DESC) AS d,
           count(*) OVER (PARTITION BY funnel_id) AS n_weeks
    FROM wk
), s AS (
    SELECT funnel_id, week, 'early' AS period FROM r WHERE a <= 2 AND n_weeks >= 2
    UNION ALL SELECT funnel_id, week, 'late' FROM r WHERE d <= 2 AND n_weeks >= 2
), p AS (
    SELECT f.funnel_id, f.channel, s.period,
           CAST(coalesce(sum(f.revenue), 0) AS DOUBLE) AS revenue, CAST(sum(f.ad_spend) AS DOUBLE) AS ad_spend,
           sum(f.ad_spend) AS spend_exact
    FROM funnel_weeks f JOIN s ON s.funnel_id = f.funnel_id AND s.week = f.week
    WHERE f.ad_spend > 0 AND f.channel IS NOT NULL
    GROUP BY f.funnel_id, f.channel, s.period
), shift AS (
    SELECT e.funnel_id, e.channel, e.revenue / e.ad_spend AS early_roas, l.revenue / l.ad_spend AS late_roas,
           l.revenue / l.ad_spend - e.revenue / e.ad_spend AS roas_change
    FROM p e JOIN p l ON l.funnel_id = e.funnel_id AND l.channel = e.channel AND l.period = 'late'
    WHERE e.period = 'early'
), share AS (
    SELECT funnel_id, channel, revenue / ad_spend AS roas,
           ad_spend / CAST(sum(spend_exact) OVER (PARTITION BY funnel_id) AS DOUBLE) AS spend_share
    FROM p WHERE period = 'late'
), score AS (
    SELECT *,
           rank() OVER (PARTITION BY funnel_id ORDER BY roas) + (count(*) OVER (PARTITION BY funnel_id, roas) - 1) / 2.0 AS roas_rank,
           rank() OVER (PARTITION BY funnel_id ORDER BY spend_share) + (count(*) OVER (PARTITION BY funnel_id, spend_share) - 1) / 2.0 AS share_rank
    FROM share
)
, b AS (SELECT *, row_number() OVER (PARTITION BY funnel_id ORDER BY roas_change, channel) AS k FROM shift)
SELECT funnel_id, channel, early_roas, late_roas, roas_change FROM b WHERE k = 1
