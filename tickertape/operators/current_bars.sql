-- Current bars: the newest delivery of every exact (ticker, date), columns unchanged.
-- Newest = greatest loaded_at (NULL oldest), then load_id, then close, volume, open,
-- high, low, with NULL and NaN lowest.
SELECT date, ticker, open, high, low, close, volume, loaded_at, load_id
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY ticker, date
            ORDER BY loaded_at DESC NULLS LAST, load_id DESC NULLS LAST,
                     CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
                     volume DESC NULLS LAST,
                     CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                     CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                     CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST
        ) AS newest
    FROM bar_feed
    WHERE ticker IS NOT NULL AND date IS NOT NULL
) AS ranked
WHERE newest = 1
