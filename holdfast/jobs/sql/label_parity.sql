WITH uncleaned AS {{repaired_snapshot}}, people AS {{value_rules}}
SELECT attribute, group_value, count(*) AS n_customers, avg(churn) AS churn_rate,
       max(churn_rate) OVER (PARTITION BY attribute) - min(churn_rate) OVER (PARTITION BY attribute) AS parity_gap
FROM {{sensitive_groups}} GROUP BY attribute, group_value
