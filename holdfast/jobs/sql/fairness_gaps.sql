SELECT model_name, attribute, count(*)::INT AS n_groups, max(selection_rate) - min(selection_rate) AS parity_gap,
       max(tpr) - min(tpr) AS tpr_gap, max(fpr) - min(fpr) AS fpr_gap, greatest(tpr_gap, fpr_gap) AS equalized_odds_gap
FROM {{group_rates}} GROUP BY model_name, attribute
