-- The table `unpacked` with its usage and engagement attributes as one list.
SELECT * EXCLUDE (
        minutes_monthly, data_gb_monthly, sms_monthly, usage_delta_pct, days_since_last_usage, active_days_30d,
        night_usage_pct, roaming_usage, topup_frequency, avg_usage_last_3m, usage_trend_3m, app_login_30d,
        self_service_usage_30d, marketing_open_rate, campaign_response_flag, last_offer_accepted,
        days_since_last_interaction),
    [minutes_monthly, data_gb_monthly, sms_monthly, usage_delta_pct, days_since_last_usage, active_days_30d,
     night_usage_pct, roaming_usage, topup_frequency, avg_usage_last_3m, usage_trend_3m, app_login_30d,
     self_service_usage_30d, marketing_open_rate, campaign_response_flag, last_offer_accepted,
     days_since_last_interaction]::DOUBLE[] AS activity
FROM unpacked
