-- First three scenarios per funnel by weakest source, then strongest destination.
WITH pcr AS (
    SELECT funnel_id, channel, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(sum(ad_spend) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks WHERE ad_spend > 0 AND channel IS NOT NULL GROUP BY funnel_id, channel
), r AS (
    SELECT funnel_id, channel, CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) AS roas, ad_spend FROM pcr
), tiers AS (
    SELECT *, avg(roas) OVER (PARTITION BY funnel_id) AS avg_roas FROM r
), t AS (
    SELECT *, CASE WHEN roas < avg_roas THEN 'under' WHEN roas > avg_roas THEN 'over' END AS tier FROM tiers
), nw AS (
    SELECT funnel_id, count(DISTINCT week) AS n_weeks FROM funnel_weeks GROUP BY funnel_id
), pairs AS (
    SELECT s.funnel_id, s.channel AS from_channel, s.roas AS s_roas, d.channel AS to_channel, d.roas AS d_roas,
           s.ad_spend AS s_spend, d.ad_spend AS d_spend,
           least(0.20 * CAST(s.ad_spend AS DOUBLE) / nw.n_weeks,
                 greatest(0.50 * CAST(d.ad_spend AS DOUBLE) / nw.n_weeks, 250.0), 1000.0) AS mv,
           least(0.35 * d.roas, d.roas - s.roas) AS m
    FROM t s JOIN t d ON d.funnel_id = s.funnel_id AND d.tier = 'over'
    JOIN nw ON nw.funnel_id = s.funnel_id
    WHERE s.tier = 'under'
), scen AS (
    SELECT funnel_id, from_channel, s_roas, to_channel, d_roas,
           round_even(s_roas * 10, 0) / 10 AS from_roas, round_even(d_roas * 10, 0) / 10 AS to_roas,
           CAST(round_even(mv, 0) AS BIGINT) AS weekly_move,
           CAST(round_even(mv * greatest(0.50 * m, 0.0), 0) AS BIGINT) AS gain_low,
           CAST(round_even(mv * greatest(0.75 * m, 0.0), 0) AS BIGINT) AS gain_base,
           CAST(round_even(mv * greatest(1.0 * m, 0.0), 0) AS BIGINT) AS gain_high,
           CASE WHEN s_spend > d_spend THEN 'Medium' ELSE 'Low' END AS confidence
    FROM pairs
)
, o AS (
    SELECT *, row_number() OVER (PARTITION BY funnel_id ORDER BY s_roas, d_roas DESC, from_channel, to_channel) AS seq FROM scen
)
SELECT funnel_id, CAST(seq AS INTEGER) AS seq, from_channel, from_roas, to_channel, to_roas, weekly_move, gain_low,
       gain_base, gain_high, confidence
FROM o WHERE seq <= 3
