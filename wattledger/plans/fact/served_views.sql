-- The analysis views as the catalog stores them, over the view published_fact.
-- They give the rows of the functions in views.py, and rank as operators/ranking.py does: distinct
-- values are ranked within narrow bands, so no task sorts the fact.

CREATE OR REPLACE VIEW price_duration AS
WITH prices AS (
    SELECT sbp_gbp_mwh AS price, floor(signum(sbp_gbp_mwh) * log1p(abs(sbp_gbp_mwh)) * 2048) AS band, count(*) AS tied
    FROM published_fact
    WHERE sbp_gbp_mwh IS NOT NULL
    GROUP BY sbp_gbp_mwh
),
bands AS (
    SELECT band, sum(sum(tied)) OVER (ORDER BY band DESC) - sum(tied) AS above FROM prices GROUP BY band
),
runs AS (
    SELECT price, tied, above + sum(tied) OVER (PARTITION BY band ORDER BY price DESC) AS last_rank
    FROM prices LEFT JOIN bands USING (band)
),
chunks AS (
    SELECT /*+ REPARTITION({tasks}, first_rank) */
           price, last_rank, explode(sequence(last_rank - tied + 1, last_rank, 65536)) AS first_rank
    FROM runs
)
SELECT price, explode(sequence(first_rank, least(first_rank + 65535, last_rank))) AS rank_desc FROM chunks;

CREATE OR REPLACE VIEW negative_price_events AS
SELECT market_id, date, settlement_period, round(sbp_gbp_mwh, 2) AS sbp, round(clean_spark_spread_gbp_mwh, 2) AS css,
       round(gas_gbp_mwh, 2) AS gas, round(carbon_gbp_mwh, 2) AS carbon
FROM published_fact
WHERE sbp_gbp_mwh < 0
ORDER BY sbp_gbp_mwh, market_id, date, settlement_period;

CREATE OR REPLACE VIEW carbon_quartiles AS
WITH costs AS (
    SELECT carbon_gbp_mwh AS cost, floor(signum(carbon_gbp_mwh) * log1p(abs(carbon_gbp_mwh)) * 2048) AS band,
           count(*) AS tied
    FROM published_fact
    WHERE carbon_gbp_mwh IS NOT NULL
    GROUP BY carbon_gbp_mwh
),
bands AS (
    SELECT band, sum(sum(tied)) OVER (ORDER BY band) - sum(tied) AS earlier, sum(sum(tied)) OVER () AS total
    FROM costs GROUP BY band
),
ranked AS (
    SELECT cost, tied, total, earlier + sum(tied) OVER (PARTITION BY band ORDER BY cost) - tied AS below
    FROM costs LEFT JOIN bands USING (band)
)
SELECT min(cost) AS min_value,
       max(cost) AS max_value,
       min(cost) FILTER (WHERE total div 4 - below BETWEEN 1 AND tied) AS q1,
       min(cost) FILTER (WHERE total div 2 - below BETWEEN 1 AND tied) AS median,
       min(cost) FILTER (WHERE total * 3 div 4 - below BETWEEN 1 AND tied) AS q3
FROM ranked;
