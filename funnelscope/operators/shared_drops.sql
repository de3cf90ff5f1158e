WITH feed AS (
    SELECT DISTINCT * FROM funnel_weeks
    QUALIFY dense_rank() OVER (PARTITION BY funnel_id, week ORDER BY loaded_at DESC, batch_id DESC) = 1
),
weekly AS (
    SELECT funnel_id, channel, CAST(date_trunc('week', week + 1) AS DATE) AS monday, coalesce(sum(revenue), 0) AS revenue
    FROM feed WHERE channel IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT now.monday AS week, f.market, a.plan, now.channel,
        CAST(CAST(now.revenue AS DOUBLE) / CAST(before.revenue AS DOUBLE) - 1 < -0.15 AS BIGINT) AS fell
    FROM weekly now
    JOIN weekly before ON before.funnel_id = now.funnel_id AND before.channel = now.channel AND before.monday = now.monday - 7 AND before.revenue > 0
    JOIN funnels f ON f.funnel_id = now.funnel_id
    JOIN accounts a ON a.account_id = f.account_id
    WHERE f.market IS NOT NULL AND a.plan IS NOT NULL
),
hit AS (
    SELECT week, market, plan, channel, count(*) AS n_pairs, CAST(sum(fell) AS BIGINT) AS n_fell
    FROM pairs
    GROUP BY GROUPING SETS ((week), (week, market), (week, plan), (week, channel), (week, market, plan),
        (week, market, channel), (week, plan, channel), (week, market, plan, channel))
    HAVING count(*) >= 10 AND 3 * sum(fell) >= 2 * count(*)
)
SELECT * FROM hit h
WHERE NOT EXISTS (
    SELECT 1 FROM hit b
    WHERE b.week = h.week
        AND (b.market IS NULL OR b.market = h.market) AND (b.plan IS NULL OR b.plan = h.plan) AND (b.channel IS NULL OR b.channel = h.channel)
        AND (b.market IS DISTINCT FROM h.market OR b.plan IS DISTINCT FROM h.plan OR b.channel IS DISTINCT FROM h.channel)
)
