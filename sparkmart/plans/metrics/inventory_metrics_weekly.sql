WITH pairs AS (SELECT *, 0 AS situation FROM {{all_pairs}})
SELECT * EXCLUDE (situation, units, out_pairs), low_stock_level AS low_stock_instance, out_pairs AS no_stock_instance,
       stock_level / nullif(units, 0)::DOUBLE AS on_hand_stock_weekly_supply
FROM {{pair_figures}}
