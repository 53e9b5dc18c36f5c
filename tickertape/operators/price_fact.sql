-- The daily price fact computed in exact integer cents, for comparing engines.
-- h(n, d) below stands for n / d rounded half away from zero, written inline as
-- sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))).
WITH staged AS (
    SELECT
        date AS price_date,
        ticker,
        round(CAST(CASE WHEN isnan(open) THEN NULL ELSE open END AS DECIMAL(28, 12)), 2) AS o,
        round(CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS DECIMAL(28, 12)), 2) AS h,
        round(CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS DECIMAL(28, 12)), 2) AS l,
        round(CAST(close AS DECIMAL(28, 12)), 2) AS c,
        volume,
        round(CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS DECIMAL(28, 12))
              - CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS DECIMAL(28, 12)), 2) AS rng,
        round((CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS DECIMAL(28, 12))
              + CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS DECIMAL(28, 12))) * 0.5, 2) AS mid,
        loaded_at
    FROM bar_feed
    WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND volume > 0
),
cents AS (
    SELECT *, CAST(c * 100 AS HUGEINT) AS cc FROM staged
),
framed AS (
    SELECT
        *,
        lag(cc) OVER w AS prev_cc,
        first_value(cc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_cc,
        sum(cc) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
        sum(cc) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(*) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        sum(cc) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS s90,
        count(*) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS n90,
        CAST(sum(volume) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS HUGEINT) AS sv
    FROM cents
    WINDOW w AS (PARTITION BY ticker ORDER BY price_date ASC NULLS LAST, loaded_at ASC NULLS LAST,
                 c ASC NULLS LAST, volume ASC NULLS LAST, o ASC NULLS LAST, h ASC NULLS LAST,
                 l ASC NULLS LAST, rng ASC NULLS LAST, mid ASC NULLS LAST)
),
metrics AS (
    SELECT
        price_date, ticker, o, h, l, c, volume, rng, mid, loaded_at,
        CASE WHEN prev_cc IS NULL OR prev_cc = 0 THEN NULL ELSE
            sign((cc - prev_cc) * 10000) * sign(prev_cc)
            * ((2 * abs((cc - prev_cc) * 10000) + abs(prev_cc)) // (2 * abs(prev_cc))) END AS ret_c,
        sign(s7) * ((2 * abs(s7) + n7) // (2 * n7)) AS ma7_c,
        sign(s30) * ((2 * abs(s30) + n30) // (2 * n30)) AS ma30_c,
        sign(s90) * ((2 * abs(s90) + n90) // (2 * n90)) AS ma90_c,
        sign(sv) * ((2 * abs(sv) + n30) // (2 * n30)) AS avgvol,
        sign(cc * n30 - s30) * ((2 * abs(cc * n30 - s30) + n30) // (2 * n30)) AS gap_c,
        CASE WHEN first_cc = 0 THEN NULL ELSE
            sign((cc - first_cc) * 10000) * sign(first_cc)
            * ((2 * abs((cc - first_cc) * 10000) + abs(first_cc)) // (2 * abs(first_cc))) END AS cum_c
    FROM framed
)
SELECT
    md5(coalesce(CAST(price_date AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(ticker, '_dbt_utils_surrogate_key_null_')) AS stock_price_id,
    price_date,
    ticker,
    CAST(o AS DECIMAL(18, 2)) AS open_price,
    CAST(h AS DECIMAL(18, 2)) AS high_price,
    CAST(l AS DECIMAL(18, 2)) AS low_price,
    CAST(c AS DECIMAL(18, 2)) AS close_price,
    CAST(mid AS DECIMAL(18, 2)) AS mid_price,
    CAST(rng AS DECIMAL(18, 2)) AS price_range,
    volume,
    CAST(CAST(ma7_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS ma_7,
    CAST(CAST(ma30_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS ma_30,
    CAST(CAST(ma90_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS ma_90,
    CAST(avgvol AS BIGINT) AS avg_volume_30,
    CAST(CAST(ret_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS daily_return_pct,
    CAST(CAST(cum_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS cumulative_return_pct,
    CAST(CAST(gap_c AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS price_vs_ma30,
    CASE WHEN c * 100 > ma30_c THEN 'above_ma30' WHEN c * 100 < ma30_c THEN 'below_ma30'
         ELSE 'at_ma30' END AS momentum_signal,
    CASE WHEN ret_c > 200 THEN 'strong_up' WHEN ret_c > 0 THEN 'up' WHEN ret_c = 0 THEN 'flat'
         WHEN ret_c > -200 THEN 'down' ELSE 'strong_down' END AS daily_return_category,
    loaded_at
FROM metrics
