WITH pairs AS (SELECT * REPLACE (yr_wk_num AS wk_num), 0 AS situation FROM {{all_pairs}})
SELECT wk_num AS yr_wk_num, * EXCLUDE (wk_num, situation, units, out_pairs),
       low_stock_level AS low_stock_instance, out_pairs AS no_stock_instance,
       stock_level / nullif(units, 0)::DOUBLE AS on_hand_stock_weekly_supply
FROM {{pair_figures}}
