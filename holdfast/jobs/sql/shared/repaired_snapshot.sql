SELECT * REPLACE (
    if(has_loyalty = 0 AND months_to_loyalty_end > 0, 0, months_to_loyalty_end) AS months_to_loyalty_end,
    if(has_loyalty = 0 AND months_to_loyalty_end > 0, NULL, loyalty_end_date) AS loyalty_end_date,
    if(default_flag = 0 AND days_past_due > 0, 1, default_flag) AS default_flag,
    if(retention_offer_accepted = 1 AND retention_offer_made = 0, 1, retention_offer_made) AS retention_offer_made)
FROM {{blanked_snapshot}}
