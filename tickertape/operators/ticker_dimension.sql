-- The ticker dimension over a relation named fact (price fact rows), computed in
-- exact integer units. h(n, d) below stands for n / d rounded half away from
-- zero, written inline as sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))).
-- The latest row is the last in series order among rows with the greatest date.
WITH stats AS (
    SELECT
        ticker,
        min(price_date) AS first_trading_date,
        max(price_date) AS last_trading_date,
        count(*) AS total_trading_days,
        min(low_price) AS all_time_low,
        max(high_price) AS all_time_high,
        CAST(sum(close_price * 100) AS HUGEINT) AS close_cents,
        CAST(sum(volume) AS HUGEINT) AS volume_sum,
        max(volume) AS max_daily_volume,
        CAST(sum(daily_return_pct * 100) AS HUGEINT) AS return_hundredths,
        count(daily_return_pct) AS returns_,
        max(daily_return_pct) AS best_day_return_pct,
        min(daily_return_pct) AS worst_day_return_pct
    FROM fact
    GROUP BY ticker
),
latest AS (
    SELECT ticker, close_price, cumulative_return_pct
    FROM (
        SELECT ticker, close_price, cumulative_return_pct,
               row_number() OVER (PARTITION BY ticker
                                  ORDER BY price_date DESC, loaded_at DESC NULLS FIRST,
                                           close_price DESC NULLS FIRST, volume DESC NULLS FIRST,
                                           open_price DESC NULLS FIRST, high_price DESC NULLS FIRST,
                                           low_price DESC NULLS FIRST, price_range DESC NULLS FIRST,
                                           mid_price DESC NULLS FIRST) AS rn
        FROM fact WHERE price_date IS NOT NULL
    ) AS ordered
    WHERE rn = 1
)
SELECT
    s.ticker AS ticker_id,
    s.ticker,
    r.company_name,
    r.sector,
    'NASDAQ' AS exchange,
    s.first_trading_date,
    s.last_trading_date,
    s.total_trading_days,
    s.all_time_low,
    s.all_time_high,
    CAST(CAST(sign(s.close_cents) * ((2 * abs(s.close_cents) + s.total_trading_days)
                                     // (2 * s.total_trading_days)) AS DECIMAL(18, 0)) * 0.01
         AS DECIMAL(18, 2)) AS avg_close_price,
    CAST(sign(s.volume_sum) * ((2 * abs(s.volume_sum) + s.total_trading_days)
                               // (2 * s.total_trading_days)) AS BIGINT) AS avg_daily_volume,
    s.max_daily_volume,
    CASE WHEN s.returns_ > 0 THEN
        CAST(CAST(sign(s.return_hundredths) * ((2 * abs(s.return_hundredths * 100) + s.returns_)
                                               // (2 * s.returns_)) AS DECIMAL(18, 0)) * 0.0001
             AS DECIMAL(18, 4)) END AS avg_daily_return_pct,
    s.best_day_return_pct,
    s.worst_day_return_pct,
    l.close_price AS latest_close_price,
    l.cumulative_return_pct AS total_return_pct
FROM stats s
LEFT JOIN ticker_reference r ON s.ticker = r.ticker
LEFT JOIN latest l ON s.ticker IS NOT DISTINCT FROM l.ticker
