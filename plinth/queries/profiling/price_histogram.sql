-- uses: plausible_listings
WITH ranged AS (
    SELECT measure, x, if(min(x) OVER m = max(x) OVER m, 0.5, 0) AS pad,
        min(x) OVER m - pad AS lo, (max(x) OVER m + pad - lo) / 60 AS width
    FROM (UNPIVOT (SELECT price, log_price FROM plausible_listings) ON price, log_price INTO NAME measure VALUE x)
    WINDOW m AS (PARTITION BY measure)
), counted AS (
    SELECT measure, lo, width, histogram(least(floor((x - lo) / width + 1e-9), 59)::INTEGER) AS counts
    FROM ranged GROUP BY ALL
)
SELECT measure, bin, lo + bin * width AS bin_low, lo + (bin + 1) * width AS bin_high,
    coalesce(counts[bin], 0)::BIGINT AS n
FROM (SELECT *, unnest(range(60))::INTEGER AS bin FROM counted)
