-- Recreates the fact table from stg_system_prices, stg_fuel_mix and dim_commodity_prices.
-- The named parameters are the fields of MarketParams and the table's name and location.

DROP TABLE IF EXISTS IDENTIFIER(:table_name);

CREATE TABLE IDENTIFIER(:table_name) (
    market_id BIGINT,
    date DATE,
    settlement_period INT,
    sbp_gbp_mwh DOUBLE,
    ssp_gbp_mwh DOUBLE,
    wind_pct DOUBLE,
    gas_gbp_mwh DOUBLE,
    carbon_gbp_mwh DOUBLE,
    spark_spread_gbp_mwh DOUBLE,
    clean_spark_spread_gbp_mwh DOUBLE,
    month DATE
)
USING parquet
OPTIONS (partitionOverwriteMode 'static')
PARTITIONED BY (month)
LOCATION :location;

WITH wind AS (
    SELECT market_id, date, settlement_period,
           try_divide(sum(if(upper(fuel_type) = 'WIND', generation_mw, 0)) * 100, sum(generation_mw)) AS wind_pct
    FROM stg_fuel_mix
    WHERE fuel_type IS NOT NULL
    GROUP BY ALL
),
costs AS (
    SELECT market_id, date,
           gas_p_per_therm / 100 / :mwh_per_therm AS gas_gbp_mwh,
           carbon_eur_per_tco2 * coalesce(eur_gbp, :eur_gbp) * :emissions_tco2_per_mwh AS carbon_gbp_mwh
    FROM dim_commodity_prices
),
fact AS (
    SELECT /*+ REBALANCE(date) */
           prices.market_id, prices.date, prices.settlement_period, sbp_gbp_mwh, ssp_gbp_mwh,
           wind_pct, gas_gbp_mwh, carbon_gbp_mwh,
           sbp_gbp_mwh - gas_gbp_mwh * :heat_rate AS spark_spread_gbp_mwh,
           spark_spread_gbp_mwh - carbon_gbp_mwh AS clean_spark_spread_gbp_mwh,
           trunc(prices.date, 'month') AS month
    FROM stg_system_prices AS prices
    LEFT JOIN wind
        -- The hash gives the aggregate a shuffle of its own, without which Spark cannot split a hot period.
        ON xxhash64(prices.date) = xxhash64(wind.date)
        AND prices.market_id = wind.market_id
        AND prices.date = wind.date
        AND prices.settlement_period = wind.settlement_period
    LEFT JOIN costs
        ON prices.market_id = costs.market_id
        AND prices.date = costs.date
)
INSERT OVERWRITE TABLE IDENTIFIER(:table_name)
SELECT * FROM fact
SORT BY month, date, settlement_period, market_id;
